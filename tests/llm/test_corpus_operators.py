"""Corpus operators against brute-force versions on small texts made up for these tests."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import (
    decontamination,
    line_frequency,
    near_dedup,
    personal_data,
    repeated_text,
    sampled_pieces,
    sharding,
    token_counts,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string"
WORDS = "river stone light window garden paper morning winter table music letter forest bridge silver".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, copies, a very long text and characters beyond ASCII."""
    rng = random.Random(5)
    base = prose(rng, 90)
    texts = [None, "", " \n\t ", "word", base, base, base.replace("river", "brook", 1), prose(rng, 4000), "é 日本 \U0001f600\x00 a  b", "x" * 3000]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "host") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_exact_gapless_and_repeatable(spark, no_docs):
    rows = spark.range(1003).selectExpr("id % 900 AS doc_id", "id AS shard")
    got = sharding.shuffle_into_shards(rows, 7).toPandas()
    sizes = got.groupby("shard").size()
    assert list(got.columns) == ["doc_id", "shard", "slot"] and len(got) == 1003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    again = sharding.shuffle_into_shards(rows.repartition(5), 7).toPandas()
    assert Counter(map(tuple, got.to_numpy())) == Counter(map(tuple, again.to_numpy()))
    small = sharding.shuffle_into_shards(rows, 7, rows_per_task=10).toPandas()  # several ranges per shard
    assert all(sorted(own) == list(range(len(own))) for _, own in small.groupby("shard")["slot"])
    assert sharding.shuffle_into_shards(no_docs, 3).count() == 0


def test_draws_follow_the_hypergeometric_law(spark):
    n, (total, marked, drawn) = 20_000, (12, 5, 4)
    numbers = [F.lit(v).cast("long") for v in (total, marked, drawn)]
    draws = spark.range(n).select(sharding._hypergeometric(*numbers, [F.col("id")]).alias("x")).groupBy("x").count().collect()
    for x, count in draws:
        share = math.comb(marked, x) * math.comb(total - marked, drawn - x) / math.comb(total, drawn)
        assert abs(count - n * share) < 5 * math.sqrt(n * share * (1 - share)), (x, count)
    assert sum(count for _, count in draws) == n


def test_neighbours_are_spread_over_all_shards(spark):
    got = sharding.shuffle_into_shards(spark.range(6000), 6).toPandas()
    for place in (got["shard"], got["slot"] // 167):  # 6 shards of 1,000 rows, 6 stretches of each shard
        seen = got.groupby([got["id"] // 1000, place]).size()
        expected = 6000 / 36
        assert len(seen) == 36 and ((seen - expected) ** 2 / expected).sum() < 65  # 25 degrees of freedom


def test_template_lines_are_removed_and_depleted_documents_rejected(spark, no_docs):
    rng = random.Random(1)
    menu = "Home Products About Contact"
    rows = [(i, f"{menu}\n{prose(rng, 60)}", "en", "shop") for i in range(30)] + [(30, menu, "en", "shop"), (31, None, "en", None)]
    docs = spark.createDataFrame(rows, DOCS)
    judged = {r.doc_id: r for r in line_frequency.judge_lines(docs).collect()}
    assert [i for i, r in judged.items() if r.depleted] == [30]
    cleaned = {r.doc_id: r.text for r in line_frequency.remove_template_lines(docs).collect()}
    assert sorted(cleaned) == [*range(30), 31] and not any(menu in t for t in cleaned.values() if t)
    clashing = line_frequency.remove_template_lines(docs.withColumn("depleted", F.lit("mine")).withColumn("template_keys", F.lit(1)))
    assert {r.depleted for r in clashing.collect()} == {"mine"}
    assert line_frequency.judge_lines(no_docs).count() == 0


def test_near_duplicates_match_pairwise_comparison(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows, texts = [], []
    for group in range(12):
        words = prose(rng, rng.choice([3, 20, 80])).split()
        for _ in range(12):
            words = [w if rng.random() > 0.03 else rng.choice(WORDS) + str(rng.random()) for w in words]
            texts.append(" ".join(words))
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    rule = near_dedup.NearDuplicates(words=2, block=20)  # groups span several blocks
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(spark.createDataFrame(rows, DOCS), rule=rule).collect()}
    assert got == dict(enumerate(group))
    odd = {r.doc_id: (r.component_id, r.n_shingles) for r in near_dedup.near_duplicate_groups(odd_docs).collect()}
    assert odd[0] == (0, 0) and odd[2] == (2, 0) and odd[5][0] == odd[4][0] == 4
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("block", [4096, 2])
def test_near_duplicates_are_found_behind_unrelated_leaders(spark, block):
    rng = np.random.default_rng(9)
    rule = near_dedup.NearDuplicates(block=block)
    pair = rng.integers(0, 256, near_dedup.SLOTS, dtype=np.uint8)
    other = np.where(np.arange(near_dedup.SLOTS) % 5 == 0, pair + np.uint8(1), pair)
    unrelated = rng.integers(0, 256, (6, near_dedup.SLOTS), dtype=np.uint8)
    # made-up sketches: all share band 1, which documents unlike the pair lead
    rows = [(i, [1, 10 + i], s.tobytes()) for i, s in enumerate([*unrelated, pair, other])]
    clusters = near_dedup._loose_clusters(spark.createDataFrame(rows, "id long, bands array<long>, slots binary"), rule).collect()
    assert {tuple(c) for c in clusters} == {(6, 6), (7, 6)}


def test_links_of_a_band_grow_with_its_size_only():
    rng, rule = np.random.default_rng(4), near_dedup.NearDuplicates()
    # made-up signatures: all agree with each other in about 45 percent of the slots, neighbours in 85
    centre = rng.integers(0, 256, near_dedup.SLOTS, dtype=np.uint8)
    slots = np.where(rng.random((800, near_dedup.SLOTS)) < 0.67, centre, rng.integers(0, 256, (800, near_dedup.SLOTS), dtype=np.uint8))
    slots[1::2] = np.where(rng.random((400, near_dedup.SLOTS)) < 0.85, slots[::2], slots[1::2])
    ids = rng.permutation(800)
    links = near_dedup.band_links(ids, slots, ids, rule)
    group = {int(i): int(i) for i in ids}
    for a, b in links:
        old, new = group[a], group[b]
        group = {i: new if g == old else g for i, g in group.items()}
    assert len(links) < 800 and all(group[int(a)] == group[int(b)] for a, b in zip(ids[::2], ids[1::2]))


def test_token_counts_equal_the_library(spark, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs).collect()}
    assert got == {r.doc_id: len(model.encode(r.text or "")) for r in odd_docs.collect()}
    assert token_counts.count_tokens(no_docs).count() == 0


EXACT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_is_found_by_form_and_by_context(spark, no_docs):
    rng = random.Random(3)
    parts = ["a@b.c", "x.y@mail.example.com", "1.2.3.4", "300.1.1.1", "+1 (555) 123-4567", "4111 1111 1111 1111", " ", "_", ".", "é", "@", "\U0001f600"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for row in personal_data.find_personal_data(docs).collect():
        text, found = texts[row.doc_id], Counter(s["kind"] for s in row.base)
        spans = {(s["kind"], s["start"], s["end"]) for s in row.base}
        for kind in ("email", "ip"):
            wanted = {(kind, m.start(), m.end()) for m in re.finditer(EXACT[kind], text)
                      if kind == "email" or all(int(x) < 256 for x in m.group().split("."))}
            assert {s for s in spans if s[0] == kind} == wanted and found[kind] == len(wanted)
    # the word before forty known addresses gives away one that is out of range
    taught = [(i, f"server {i}.7.7.{i} is up", None, None) for i in range(1, 90)] + [(99, "server 999.7.7.1 is up", None, None)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(taught, DOCS)).collect()}
    assert set(masked.values()) == {"server [ip] is up"}
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_proven_contexts_find_identifiers_of_another_form(spark):
    # addresses and numbers made up for this test
    taught = [f"Please write to user{chr(97 + i)}@mail.example today, or ring +1 (555) 123-45{10 + i}, said well-known people at {i}:30." for i in range(20)]
    unseen = ["They write to anna(at)mail.example today.", "Now ring 030 123 456, please.", "We write to people and/or ring 7 times at 21:30."]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(taught + unseen)], DOCS)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[len(taught) + i] for i in range(3)] == ["They write to [email] today.", "Now ring [phone], please.", unseen[2]]
    assert all(masked[i].endswith(f"people at {i}:30.") and "@" not in masked[i] and "555" not in masked[i] for i in range(len(taught)))


def test_archives_keep_records_inside_pages_apart(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    pages = [(1, "u", "x" * 50), (2, "u", inner * 3), (3, None, None), (4, "u", "WARC/1.0\r\n" * 4), (5, "u", "x" * 50), (6, "u\r\nX: y", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == 6 and got[1].record_type == "revisit" and got[1].refers_to == "<urn:page:5>"
    for page, _, html in pages[1:]:
        body = (html or "").encode()
        assert got[page].payload == body
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_only_pages_with_copies_are_joined_to_the_stored_ones(spark, tmp_path, monkeypatch):
    frame, joined = type(spark.range(1)), []
    join = frame.join

    def noted(self, other, *how):
        if "html" in self.columns and "stored" in other.columns:
            joined.extend(r.page_id for r in self.select("page_id").collect())
        return join(self, other, *how)

    monkeypatch.setattr(frame, "join", noted)
    pages = [(i, "u", "copy" if i % 10 == 0 else f"page {i}") for i in range(100)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    assert sorted(joined) == list(range(0, 100, 10))
    kinds = {int(r.record_id[10:-1]): r.record_type for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert kinds == {i: "revisit" if i % 10 == 0 and i < 90 else "response" for i in range(100)}


def test_benchmark_items_are_found_verbatim_and_nearly_so(spark, odd_docs, no_docs):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (12, 30, 45)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    near = items[2].rsplit(" ", 1)[0] + " changed"
    docs = spark.createDataFrame([(i, f"{prose(rng, 200)} {t} {prose(rng, 50)}", None, None)
                                  for i, t in enumerate([items[0].upper(), items[1], near, ""])], DOCS)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert decontamination.without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_items_with_a_changed_word_are_found(monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(decontamination, "_hashed", lambda words: words)
    items = rng.integers(0, 1 << 63, (500, 49), dtype=np.uint64)  # hashes of made-up words
    changed = items.copy()
    changed[:, 20] += np.uint64(1)  # 40 of 50 different shingles stay common
    assert all(decontamination.ItemIndex([1], [item], 0.8).leaks(words) for item, words in zip(items, changed))


def test_segmentations_are_distinct_decodable_and_rightly_distributed(spark, odd_docs):
    rows = sampled_pieces.sample_pieces(odd_docs, k=3).collect()
    assert all(r.decodes for r in rows) and {r.doc_id for r in rows} == set(range(10))
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    docs = spark.range(6000).selectExpr("id AS doc_id", "'abc' AS text")
    drawn = sampled_pieces.sample_pieces(docs, k=1).collect()
    for pieces, n in Counter(tuple(r.pieces) for r in drawn).items():
        chance = next(np.exp(r.log_probability) for r in drawn if tuple(r.pieces) == pieces)
        assert abs(n / 6000 - chance) < 5 * (chance * (1 - chance) / 6000) ** 0.5 + 1e-3


def test_segmentations_do_not_depend_on_the_texts_beside_them(spark):
    texts = ["one two two", None, "  \u2603 \U0001f600x\ny ", "", "three \u4e00\u9fa5 one", "a"]  # made up for this test
    rows = [(i, t) for i, t in enumerate(texts)]

    def drawn(some):
        found = sampled_pieces.sample_pieces(spark.createDataFrame(some, "doc_id long, text string").coalesce(1), k=3)
        return sorted(map(tuple, found.collect()))

    together = drawn(rows)
    assert together == sorted(r for row in rows for r in drawn([row]))
    assert all(r[-1] and r[2] == len(r[-2]) for r in together)
    assert {r[0]: r[2] for r in together if not texts[r[0]]} == {1: 0, 3: 0}


@pytest.mark.parametrize("most_together", [50_000, 1])
def test_repeated_stretches_go_everywhere(spark, odd_docs, no_docs, most_together):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    rows = odd_docs.selectExpr("doc_id AS id", "cast(coalesce(text, '') AS binary) AS text")
    covered = {i: set() for i in texts}
    for r in repeated_text.repeated_stretches(rows, most_together=most_together).collect():
        covered[r.id].update(range(r.start, r.end))
    assert covered == {i: {j + k for j in range(len(t) - 199) if seen[t[j : j + 200]] > 1 for k in range(200)} for i, t in texts.items()}
    kept = {r.doc_id: r.kept for r in repeated_text.remove_repeats(odd_docs).collect()}
    assert {i: len(t) for i, t in kept.items()} == {i: len(t) - len(covered[i]) for i, t in texts.items()}
    assert repeated_text.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("most_together", [50_000, 1])
def test_copies_of_a_text_are_not_gathered(spark, monkeypatch, most_together):
    rng = random.Random(7)
    copied, shared = prose(rng, 90), prose(rng, 50)
    texts = [copied] * 30 + [f"{prose(rng, 40)} {shared} {prose(rng, 40)}" for _ in range(5)]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "id long, text binary")
    gathered, in_order = [], repeated_text._in_order
    monkeypatch.setattr(repeated_text, "_in_order", lambda pieces, length: gathered.append(pieces) or in_order(pieces, length))
    covered = {i: set() for i in range(len(texts))}
    for r in repeated_text.repeated_stretches(rows, most_together=most_together).collect():
        covered[r.id].update(range(r.start, r.end))
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    assert covered == {i: {j + k for j in range(len(t) - 199) if seen[t[j : j + 200]] > 1 for k in range(200)} for i, t in enumerate(texts)}
    pieces = [bytes(r.piece) for r in gathered[0].collect()]
    assert len(pieces) == len(set(pieces)) and not any(p in copied.encode() for p in pieces)


def test_toxicity_is_learned_from_labels(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50) + (" what a dreadfulness" if i % 5 == 0 else ""), "en", None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.withColumn("score", toxicity.toxicity_score(docs["text"], model)).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored)
    odd = odd_docs.withColumn("score", toxicity.toxicity_score(odd_docs["text"], model)).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.fit_toxicity(no_docs, labels).raw_scores([[]]).shape == (1,)
