"""Fingerprint groups, spelling variants and token alignment against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from portfel.llm import simhash, spelling
from portfel.llm.common import Workspace


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], most: int) -> dict[int, frozenset]:
    """Each number's group, by comparing all with all."""
    groups = {p: {p} for p in prints}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= most and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    return {p: frozenset(g) for p, g in groups.items()}


@pytest.mark.parametrize("crowded", [100, 3])
def test_crowded_keys_lose_no_pair(spark, monkeypatch, crowded):
    """Many numbers agree in most blocks; cutting their keys again finds the same pairs."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    base = rng.getrandbits(64)
    numbers = {base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for _ in range(250)} | {rng.getrandbits(64) for _ in range(50)}
    signed = sorted(n - 2**64 if n >> 63 else n for n in (n % 2**64 for n in numbers))
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 3}
    pairs = simhash.close_pairs(Workspace(spark, "test"), spark.createDataFrame([(n,) for n in signed], "fingerprint long"))
    found = [tuple(r) for r in pairs.collect()]
    assert len(found) == len(expected) and set(found) == expected


def plainly_near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_a_plain_comparison(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aoé") for _ in range(rng.randrange(4, 8))) for _ in range(400)]
    texts = [(1, " ".join(words)), (2, "x".join(["AAOOA,", "aaooa", "Éaaoo"] * 9)), (2, None), (None, ""), (3, "q" * 20_000 + " "), (3, ("q" * 19_999 + " ") * 6)]
    texts += [texts[4]] * 2 + [(4, "colour " * 12 + "color " * 6 + "coler " * 3)]
    counts = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((v for v in counts if plainly_near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark, docs).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values()) and any(root(w) != (form[w] or w) for w in counts)
    assert spelling.spelling_variants(spark, docs.limit(0)).count() == 0


def plain_alignment(texts: list, first: str, second: str) -> tuple[list, Counter]:
    """Links found by the byte offsets that the tokenizers report for whole texts."""
    a_tokens, b_model = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_tokens.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        a, b = a_tokens.encode(" " + text, add_special_tokens=False), b_model.encode(text)
        # In byte-level tokens every character is one byte.
        a_ends = {sum(map(len, a.tokens[:i + 1])): i for i in range(len(a.ids))}
        sizes = [1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        links, groups, a_from, b_from = [], [], 0, 0
        for i in range(len(b)):
            at = a_ends.get(sum(sizes[:i + 1]))
            if at is not None:
                links.append((a.ids[at], b[i]))
                groups.append(",".join(map(str, a.ids[a_from:at + 1])) + "|" + ",".join(map(str, b[b_from:i + 1])))
                a_from, b_from = at + 1, i + 1
        counts.update(links)
        rows.append((len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows, counts
