"""Rates for documents so that a corpus has its domains in given shares.

A document need not belong to one domain only. A classifier learned from labelled documents gives its share
in each domain; the rates then solve a least-squares problem with no rate below 0: the expected tokens of
each domain, summed over documents by their shares, shall match the target. Each step of the projected
gradient needs one sum per domain over all documents; the rates themselves never leave their rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import NOT_SPACE, Chunk, row_of, text_chunks, word_codes, word_spans
from tablewright.llm.storage import stored

SLOTS = 1 << 14
SAMPLE = 20_000
#: Words of a text aren't independent, so a text counts as no more than this many.
EVIDENCE = 25


def word_slots(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each word, its text, and the number of words of each text."""
    starts, ends, bounds = word_spans(chunk, NOT_SPACE)
    return (word_codes(chunk, starts, ends) % np.uint64(SLOTS)).astype(np.int64), row_of(bounds), np.diff(bounds)


def learn_domains(labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> np.ndarray:
    """Log chance of each word slot in each domain, from at most ``sample`` rows of ``labelled`` (doc_id, text, domain)."""
    known = labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "domain").limit(sample).distinct()
    rows = labelled.join(F.broadcast(known), ["doc_id", "domain"]).select("domain", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), SLOTS), np.int64)
        for chunk in text_chunks(batches):
            slots, row, _ = word_slots(chunk)
            domain = np.array([domains.index(x) for x in chunk.rows.column(0).to_pylist()], np.int64)
            np.add.at(total, (domain[row], slots), 1)
        domain, slot = np.nonzero(total)
        yield pa.record_batch([pa.array(domain), pa.array(slot), pa.array(total[domain, slot])], ["domain", "slot", "n"])

    table = np.full((len(domains), SLOTS), 0.5)
    for row in rows.mapInArrow(count, "domain long, slot long, n long").groupBy("domain", "slot").agg(F.sum("n").alias("n")).toLocalIterator():
        table[row["domain"], row["slot"]] += row["n"]
    return np.log(table / table.sum(axis=1, keepdims=True))


def domain_shares(chunk: Chunk, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its share in each domain; texts without words belong to all alike."""
    slots, row, words = word_slots(chunk)
    evidence = np.column_stack([np.bincount(row, chance[slots], len(words)) for chance in chances]).astype(float)
    evidence *= (np.minimum(words, EVIDENCE) / np.maximum(words, 1))[:, None]
    shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    return words, shares / shares.sum(axis=1, keepdims=True)


def mix_to_targets(
    documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], tokens: int | None = None, *, tolerance: float = 1e-4, least_gain: float = 0.01
) -> DataFrame:
    """Return doc_id, n_tokens, shares (by domain), rate and missed domains for every row of ``documents`` (doc_id, text).

    ``rate`` is how often a document is to be read: ``sum(rate * n_tokens * shares[d])`` is close to
    ``targets[d]``, scaled to ``tokens`` in all (by default as many as there are). Tokens are words between
    white space. ``labelled`` has doc_id, text and domain; rows with other or no domains are skipped. Empty
    texts keep a rate of 1 or so, having no tokens. Repeated rows get equal rates; extra columns are ignored.

    The fit ends when all domains are within ``tolerance`` (a share of all tokens) of their targets, or when a
    step lowers the squared error by less than ``least_gain`` of it, as for a domain that no document belongs
    to. ``missed`` then names the domains that are off by more, in every row; otherwise it is empty.
    """
    domains = sorted(targets)
    chances = learn_domains(labelled, domains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, shares = domain_shares(chunk, chances)
            yield pa.record_batch([chunk.rows.column(0), pa.array(words), pa.array(list(shares), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "shares"])

    weighed = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_tokens long, shares array<double>"), "domain-shares")
    share = [F.get("shares", F.lit(i)) for i in range(len(domains))]

    def totals(rate: Column) -> np.ndarray:
        return np.array(weighed.agg(*[F.sum(rate * F.col("n_tokens") * s) for s in share]).first(), dtype=float)

    rate = F.lit(1.0)
    now = mass = np.nan_to_num(totals(rate))
    aim = np.array([targets[d] for d in domains], float)
    aim *= (tokens or mass.sum()) / aim.sum()
    # Errors count in relation to a domain's tokens. As a document's shares sum to 1, a step of 1 is then never too long.
    error = np.inf
    while np.abs(now - aim).max() > tolerance * aim.sum():
        before, error = error, float((((now - aim) ** 2) / np.maximum(mass, 1)).sum())
        if error > (1 - least_gain) * before:
            break
        slope = (now - aim) / np.maximum(mass, 1)
        rate = F.greatest(F.lit(0.0), rate - sum((s * float(x) for s, x in zip(share, slope, strict=True)), F.lit(0.0)))
        now = np.nan_to_num(totals(rate))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    missed = [d for d, off in zip(domains, np.abs(now - aim), strict=True) if off > tolerance * aim.sum()]
    return weighed.select(
        "doc_id", "n_tokens", named.alias("shares"), rate.alias("rate"), F.array(*map(F.lit, missed)).cast("array<string>").alias("missed")
    )
