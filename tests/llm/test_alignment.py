"""Tokenizer alignment against a token-by-token version, on texts made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabflow.llm import alignment

TEXTS = [
    "The river winds past old stone bridges.", "The river winds past old stone bridges.", "river", "", None, " ", "two  blanks\n\nand lines\t",
    "é 日本語 \U0001f600 naïve", "<|endoftext|> and <s> are plain text", "x" * 700, "abcd" * 3000 + "e", "1234567890 " * 40, "ﬁ full-width Ａ", "a\x00b", "don't  stop here", "abcabc" * 50,
]


def slowly(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet, rows, held = alignment.byte_alphabet(), {}, Counter()
    for i, text in enumerate(texts):
        a = [(t, bytes(alphabet[c] for c in a_model.id_to_token(t))) for t in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for t in b_model.encode(text or ""):
            piece = b_model.id_to_piece(t)
            b.append((t, bytes([int(piece[3:5], 16)]) if b_model.is_byte(t) else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
            rows[i] = (0, 0, [], Counter())
            continue
        groups, ai, bi, a_end, b_end = [], 0, 0, 0, 0
        while ai < len(a):
            left, right = [a[ai]], [b[bi]]
            a_end, b_end, ai, bi = a_end + len(a[ai][1]), b_end + len(b[bi][1]), ai + 1, bi + 1
            while a_end != b_end:
                if a_end < b_end:
                    left.append(a[ai])
                    a_end, ai = a_end + len(a[ai][1]), ai + 1
                else:
                    right.append(b[bi])
                    b_end, bi = b_end + len(b[bi][1]), bi + 1
            groups.append(([t for t, _ in left], [t for t, _ in right]))
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        rows[i] = (len(a), len(b), groups, links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = {}
    for i, (n_a, n_b, groups, links) in rows.items():
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out[i] = (n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
                  sum(n * held[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if written else "")
    return out


def test_alignment_equals_a_token_by_token_version(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")
    expected = slowly(TEXTS)
    assert sum(row[0] > 0 for row in expected.values()) >= 10
    for slice_bytes, part_pairs in ((1 << 21, 2_000_000), (50, 20)):
        monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(alignment, "PART_PAIRS", part_pairs)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs.repartition(2)).collect()}
        assert got == expected
    assert alignment.align_tokenizers(docs.where("false")).count() == 0
