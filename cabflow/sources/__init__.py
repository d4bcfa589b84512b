"""Readers: raw trip files, date-partitioned layers, gold summaries, zones and topics."""
