"""Aligns the tokens of two tokenizers over a corpus and says how usual each alignment is.

Tokens are linked where one of each tokenizer end at the same byte. The corpus-wide count
of every linked pair is needed back at the documents, for more pairs than a task could hold:

1. Tasks encode texts and gather links. When enough have come together they are sorted by pair
   and cut by a radix of the second token into runs, compressed with zstd and written as rows.
2. The runs of a radix are merged through a heap, a bounded number at a time, which counts each
   pair; Spark adds the counts up.
3. The runs are read once more beside the counts of their radix. Those are ordered by the second
   token, so its highest count is known when its pairs have passed, and every run streams the
   counts of its pairs back to its documents.

A pair that every document holds is one entry per run, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portfel.llm.common import Workspace, small_or_shuffled
from portfel.llm.token_counts import BEFORE_SPACE, _splits_at_spaces

SPACE = "▁"
# A pair is one number: radix and rest of the second token, then the first token; and a document's place.
TOKEN_BITS, PLACE_BITS, RADIX_BITS = 20, 22, 5
REST_BITS = TOKEN_BITS - RADIX_BITS
# Links that a task gathers before it sorts them, and compressed bytes of runs that one task merges.
GATHERED, MERGED_BYTES = 4_000_000, 64_000_000
# Pieces of text whose tokens a task remembers.
REMEMBERED = 300_000
RUN_FIELDS = "chunk bigint, place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, radix int, run binary"


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace(SPACE, " ").encode()


class _Aligner:
    """Links of pieces of text, which begin with a space: remembered, since most pieces recur."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = _byte_level_alphabet()
        self.first_bytes = {i: bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
                            for token, i in self.first.get_vocab(with_added_tokens=True).items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [_piece_bytes(p, self.second.is_byte(i)) for i, p in enumerate(pieces)]
        if max(self.first_bytes) >> TOKEN_BITS or len(pieces) >> TOKEN_BITS:
            raise ValueError(f"token ids must be below {1 << TOKEN_BITS}")
        self.first_names = {i: str(i) for i in self.first_bytes}
        self.second_names = [str(i) for i in range(len(pieces))]
        self.second_codes = [_pair(0, i) for i in range(len(pieces))]
        self.lone_space = self.second.piece_to_id(SPACE)
        # Neither tokenizer may join a character to a space that follows it, or pieces would depend on their neighbours.
        apart = _splits_at_spaces(json.loads(definition)) and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.cut: Callable[[str], list[str]] = BEFORE_SPACE.split if apart else lambda text: [text]
        self.known: dict[str, tuple] = {}

    def _second_ids(self, pieces: list[str]) -> list[list[int]]:
        # The model adds the leading space, but not to an empty text.
        return [ids or [self.lone_space] for ids in self.second.encode([p[1:] for p in pieces], num_threads=1)]

    def learn(self, pieces: Sequence[str]) -> None:
        """Remember (links as bytes, groups as text, tokens of each kind) of the pieces; None where bytes differ."""
        first, second, a_names, b_names, codes = self.first_bytes, self.second_bytes, self.first_names, self.second_names, self.second_codes
        encoded = self.first.encode_batch_fast(pieces, add_special_tokens=False)
        for piece, a_ids, b_ids in zip(pieces, [e.ids for e in encoded], self._second_ids(pieces), strict=True):
            whole = piece.encode()
            if b"".join([first[i] for i in a_ids]) != whole or b"".join([second[i] for i in b_ids]) != whole:
                self.known[piece] = None
                continue
            # ``ahead`` is how many bytes the first tokenizer's tokens so far end behind the second's.
            links, groups, ahead, a_group, b_group, following = [], [], 0, "", "", iter(b_ids)
            for a in a_ids:
                ahead += len(first[a])
                a_group = f"{a_group},{a_names[a]}" if a_group else a_names[a]
                while ahead > 0:
                    b = next(following)
                    ahead -= len(second[b])
                    b_group = f"{b_group},{b_names[b]}" if b_group else b_names[b]
                if not ahead:
                    links.append(codes[b] | a)
                    groups.append(f"{a_group}|{b_group}")
                    a_group = b_group = ""
            self.known[piece] = (array("q", links).tobytes(), ";".join(groups), len(a_ids), len(b_ids))

    def align(self, text: str | None) -> tuple[np.ndarray, str, int, int] | None:
        """Links, groups and numbers of tokens of a whole text; None if it has no tokens."""
        if not text:
            return None
        pieces = self.cut(" " + text)
        new = list({p for p in pieces if p not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(pieces))
        for start in range(0, len(new), 2000):
            self.learn(new[start:start + 2000])
        found = list(map(self.known.__getitem__, pieces))
        if None in found:
            return None
        links, groups, n_a, n_b = zip(*found)
        return np.frombuffer(b"".join(links), np.int64), ";".join(groups), sum(n_a), sum(n_b)


def _pair(a: int, b: int) -> int:
    radix, rest = b & ((1 << RADIX_BITS) - 1), b >> RADIX_BITS
    return ((radix << REST_BITS | rest) << TOKEN_BITS) | a


def _runs(links: list[np.ndarray], places: list[int]) -> Iterator[tuple[int, bytes]]:
    """(radix, run): the gathered links by pair and document. A run holds pairs, documents and counts."""
    keys = np.concatenate(links) << PLACE_BITS | np.repeat(places, [len(x) for x in links])
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts, keys = np.diff(np.append(starts, len(keys))).astype(np.int32), keys[starts]
    pairs, places = keys >> PLACE_BITS, (keys & ((1 << PLACE_BITS) - 1)).astype(np.int32)
    cuts = np.searchsorted(pairs, np.arange(1 + (1 << RADIX_BITS), dtype=np.int64) << (REST_BITS + TOKEN_BITS))
    pack = zstandard.ZstdCompressor(level=1).compress
    for radix, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps = np.diff(pairs[a:b], prepend=0)
            yield radix, pack(steps.tobytes() + places[a:b].tobytes() + counts[a:b].tobytes())


def _read_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(run)
    n = len(data) // 16
    return (np.cumsum(np.frombuffer(data, np.int64, n)), np.frombuffer(data, np.int32, n, 8 * n),
            np.frombuffer(data, np.int32, n, 12 * n))


def _encode(docs: DataFrame, text: str, keep: Sequence[str], definition: str, model: bytes) -> DataFrame:
    """A row per document, with its columns ``keep``, and a row per run of links; a chunk has both."""
    kept = StructType([docs.schema[c] for c in keep])
    own = StructType.fromDDL(RUN_FIELDS)
    for i, field in enumerate(kept):
        field.nullable = True
    schema = StructType([*own, *[type(f)(f"kept {i}", f.dataType) for i, f in enumerate(kept)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        aligner = _Aligner(definition, model)
        chunk = TaskContext.get().partitionId() << 32
        links, places, gathered, place = [], [], 0, 0

        def written() -> Iterator[pa.RecordBatch]:
            for radix, packed in _runs(links, places) if links else ():
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "radix": radix, "run": packed}], out)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for value in part.column(part.num_columns - 1):
                    made = aligner.align(value.as_py())
                    if made is None:
                        rows.append((chunk, place, 0, 0, 0, 0, "", None, None))
                    else:
                        found, groups, n_a, n_b = made
                        digest = hashlib.sha256(groups.encode()).hexdigest()
                        rows.append((chunk, place, n_a, n_b, len(found), len(found), digest, None, None))
                        links.append(found)
                        places.append(place)
                        gathered += len(found)
                    place += 1
                    if gathered >= GATHERED or place >> PLACE_BITS:
                        yield from written()
                        links, places, gathered, place, chunk = [], [], 0, 0, chunk + 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), out)]
                yield pa.RecordBatch.from_arrays(columns + [part.column(i).cast(out.field(len(own) + i).type) for i in range(len(keep))], schema=out)
        yield from written()

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("whole text")).mapInArrow(run, schema)


def _merge_runs(key: tuple, runs: pa.Table) -> pa.Table:
    """Counts of the pairs in some runs of one radix."""

    def entries(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, _, counts = _read_run(run)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return zip(pairs[starts].tolist(), np.add.reduceat(counts, starts, dtype=np.int64).tolist())

    merged = heapq.merge(*(entries(r.as_py()) for r in runs["run"]))
    counted = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(merged, itemgetter(0))]
    pairs, counts = zip(*counted)
    return pa.table({"radix": pa.array([key[0].as_py()] * len(pairs), pa.int32()), "pair": pa.array(pairs, pa.int64()), "n": pa.array(counts, pa.int64())})


def _send_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each document of the runs: links whose count is their second token's highest, and the sum of counts."""
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    starts = np.flatnonzero(np.diff(pairs >> TOKEN_BITS, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, len(n)))) if len(n) else n
    out = []
    for chunk, run in zip(runs["chunk"], runs["run"]):
        held, places, times = _read_run(run.as_py())
        at = np.searchsorted(pairs, held)
        some, place = np.unique(places, return_inverse=True)
        sums, best = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
        np.add.at(sums, place, n[at] * times)
        np.add.at(best, place, (n[at] == highest[at]) * times)
        out.append(pa.table({"chunk": np.full(len(some), chunk.as_py(), np.int64), "place": some, "n_best": best, "count_sum": sums}))
    return pa.concat_tables(out) if out else pa.table({"chunk": pa.array([], pa.int64()), "place": pa.array([], pa.int32()),
                                                       "n_best": pa.array([], pa.int64()), "count_sum": pa.array([], pa.int64())})


def align_tokens(spark: SparkSession, docs: DataFrame, first_file: str, second_file: str, keep: Sequence[str] = ("doc_id",),
                 text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers line up: one table of documents, one of linked pairs.

    ``first_file`` is a byte-level tokenizer of the ``tokenizers`` library and encodes a space and the text;
    ``second_file`` is a ``sentencepiece`` model, which adds the space itself. Special tokens are not added, and
    their strings in a text are text. Documents: the columns ``keep``, then n_a and n_b (tokens), n_groups (parts
    between common ends), n_links (pairs that end together), n_best (links whose pair no other pair of their second
    token outnumbers), count_sum (corpus-wide counts, summed over the links) and groups_sha256, a digest of
    the groups' ids. Pairs: (a, b, n). Rows stay as they are, also where they repeat. A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty digest.
    """
    work = Workspace(spark, "token-alignment")
    encoded = work.keep(_encode(docs, text, keep, Path(first_file).read_text(encoding="utf-8"), Path(second_file).read_bytes()), "encoded")
    runs = encoded.where("run is not null").select("chunk", "radix", "run")
    size = runs.agg(F.sum(F.octet_length("run"))).first()[0] or 0
    parts = max(1, size // (MERGED_BYTES << RADIX_BITS))
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int"))
    counts = work.keep(dealt.groupBy("radix", "part").applyInArrow(_merge_runs, "radix int, pair bigint, n bigint")
                       .groupBy("radix", "pair").agg(F.sum("n").alias("n")), "counts")
    everywhere = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("int"))))
    sent = (dealt.groupBy("radix", "part").cogroup(everywhere.groupBy("radix", "part"))
            .applyInArrow(_send_back, "chunk bigint, place int, n_best bigint, count_sum bigint"))
    shares = work.keep(sent.groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "shares")
    documents = encoded.where("place is not null").drop("radix", "run").join(small_or_shuffled(shares, F.lit(4)), ["chunk", "place"], "left")
    columns = [F.col(f"kept {i}").alias(c) for i, c in enumerate(keep)]
    none = F.lit(0).cast("long")
    rest = F.col("pair").bitwiseAND((1 << TOKEN_BITS) - 1)
    second = F.shiftright("pair", TOKEN_BITS)
    b = F.shiftleft(second.bitwiseAND((1 << REST_BITS) - 1), RADIX_BITS) + F.shiftright(second, REST_BITS)
    return (documents.select(*columns, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                             F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"),
            counts.select(rest.cast("int").alias("a"), b.cast("int").alias("b"), "n"))
