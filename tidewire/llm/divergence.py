"""How the sources of each language differ in their words: which sources are unlike, and which words set each apart.

Words are counted by 63-bit digests, and no shuffle between the counting and the result moves anything else.
A block of texts gives the spelling of each of its words once for each language; the smallest and the largest spelling found for a
digest differ when words share it.  Such words are counted again, each under a number of its own below 0.
Spellings are joined back only to the words that a result lists.

All values are whole numbers, computed exactly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.staging import numbered, staged

#: A term is a run of ASCII letters and of characters outside ASCII; A to Z are lower-cased.
TERM_BYTES = T.byte_set(string.ascii_letters.encode() + bytes(range(128, 256)))
_UPPER = T.byte_set(string.ascii_uppercase.encode())
#: Text that is counted at a time.
BLOCK_BYTES = 16 << 20
#: Shares of a term are given in billionths.
SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Terms times sources that one task compares.
TABLE_CELLS = 4_000_000


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    changed = np.ones(len(keys[0]), dtype=bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changed)


def count_block(part: pa.RecordBatch, digest_bits: int, every_spelling: bool) -> pa.RecordBatch | None:
    """Terms of a block of ``lang``, ``source`` and ``text``: occurrences and documents of each in each source."""
    lang, source = (np.asarray(part.column(k).dictionary_encode().indices, dtype=np.int64) for k in (0, 1))
    groups = lang * part.num_rows + source
    order = np.argsort(groups, kind="stable")
    part, groups = part.take(pa.array(order)), groups[order]
    texts = T.flat_texts(part.column(2))
    words = T.find_words(texts, TERM_BYTES)
    if not len(words.starts):
        return None
    letters = texts.data[words.inside]
    letters[_UPPER[letters]] += 32
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()

    # One number for each occurrence, its term above its row; sorted, a term's rows are those of one source after another.
    found = np.asarray(terms.indices).astype(np.int64) << 32 | words.rows
    found.sort()
    at = _starts(found)
    term, row, times = found[at] >> 32, found[at] & 0xFFFFFFFF, np.diff(np.append(at, len(found)))
    first = _starts(term, groups[row])
    spelled = np.full(len(first), every_spelling)
    spelled[_starts(term[first], groups[row[first]] // part.num_rows)] = True
    flat = T.flat_texts(terms.dictionary)
    whole = T.Words(flat.offsets[:-1], flat.offsets[1:], np.arange(len(flat.offsets)), np.ones(len(flat.data), dtype=bool))
    digests = (T.hash_words(flat, whole) >> np.uint64(64 - digest_bits)).astype(np.int64)
    where = pa.array(row[first])
    return pa.RecordBatch.from_arrays([
        part.column(0).take(where), part.column(1).take(where), pa.array(digests[term[first]]), pa.array(np.add.reduceat(times, first)),
        pa.array(np.diff(np.append(first, len(term)))), terms.dictionary.take(pa.array(term[first], mask=~spelled))],
        ["lang", "source", "digest", "n", "docs", "term"])


def _count(texts: DataFrame, digest_bits: int, every_spelling: bool = False) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in T.row_blocks(batches, "text", BLOCK_BYTES):
            found = count_block(part, digest_bits, every_spelling)
            if found is not None:
                yield found

    return texts.mapInArrow(counted, "lang string, source string, digest long, n long, docs long, term string")


def _common(counts: DataFrame) -> DataFrame:
    """Counts by source of the terms in enough documents of their language, with the language's count and two spellings.

    ``first`` marks one row of each term.
    """
    by_source = counts.groupBy("lang", "digest", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("term").alias("term"), F.max("term").alias("other"))
    term = Window.partitionBy("lang", "digest")
    return (by_source.select("lang", "digest", "source", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"),
                             F.min("term").over(term).alias("term"), F.max("other").over(term).alias("other"),
                             (F.col("source") == F.min("source").over(term)).alias("first"))
            .where((F.col("docs") >= MIN_DOCUMENTS) | (F.col("term") != F.col("other"))).drop("docs"))


def common_terms(texts: DataFrame, digest_bits: int = 63) -> DataFrame:
    """Stored counts of the terms that a result can list; terms that share a digest are told apart by their text."""
    common = staged(_common(_count(texts, digest_bits)), "terms")
    clashing = common.where("term <> other").select("lang", "digest").distinct()
    if clashing.isEmpty():
        return common
    again = staged(_count(texts, digest_bits, every_spelling=True).join(clashing, ["lang", "digest"], "left_semi"), "spelled-terms")
    numbers = numbered(again.select("term").distinct(), ["term"], "number")
    again = again.drop("digest").join(numbers, "term").withColumn("digest", -1 - F.col("number"))
    return staged(common.where("term = other").unionByName(_common(again)), "terms")


def _share(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / total), in decimals, as the product can exceed 64 bits; 0 without a total."""
    wide = lambda number: number.cast("decimal(19,0)")
    product = wide(n + 1) * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(total > 0, 1 + F.call_function("div", product, F.when(total > 0, wide(total)))).otherwise(0)


def _excess(share: Column | np.ndarray, base: Column | np.ndarray) -> Column | np.ndarray:
    return (share - base) * (share - base)


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Over some terms, the sum of (p - q)^2 / q for each source (p) and each other one (q)."""
    names, base = sources["other"], np.asarray(sources["base"])
    order = {name: k for k, name in enumerate(names.to_pylist())}
    _, row = np.unique(np.asarray(terms["digest"]), return_inverse=True)
    shares = np.tile(base, (int(row.max(initial=-1)) + 1, 1))
    shares[row, [order[name] for name in terms["source"].to_pylist()]] = np.asarray(terms["share"])
    sums = np.array([(_excess(shares[:, [k]], shares) // shares).sum(axis=0) for k in range(len(base))], dtype=np.int64).reshape(-1)
    each = np.arange(len(base))
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(sums)), "source": names.take(pa.array(np.repeat(each, len(base)))),
                     "item": names.take(pa.array(np.tile(each, len(base)))), "value": sums})


def source_divergence(docs: DataFrame, digest_bits: int = 63) -> DataFrame:
    """How far each source of a language is from each other one, and the words that set it apart.

    With p a term's smoothed share in the source, in billionths, and q that in the other source, the rows of
    part ``pair`` sum floor((p - q)^2 / q) over all terms in at least 3 documents of the language.  The rows of part
    ``term`` list up to 200 such terms that the source uses more than the language as a whole (q).  ``rank`` counts from
    the highest value, ties by item.

    A null text, language or source is an empty one.  A source without terms, or in a language without common ones, still has
    its pairs.  Repeated rows count as often as they occur; other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms = common_terms(texts, digest_bits)
    totals = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(totals, "lang", "left").na.fill(0)
    groups = staged(groups.select("lang", "source", *[(F.col(name) + F.col("terms")).alias(name) for name in ("total", "lang_total")], "terms")
                    .withColumn("base", _share(F.lit(0).cast("long"), F.col("total"))), "sources")
    sizes = groups.groupBy("lang").agg(F.ceil(F.first("terms") * F.count("*") / TABLE_CELLS).alias("blocks"))
    priced = (terms.join(groups, ["lang", "source"]).join(sizes, "lang")
              .select("lang", "source", "digest", _share(F.col("n"), F.col("total")).alias("share"), _share(F.col("lang_n"), F.col("lang_total")).alias("usual"),
                      F.pmod(F.xxhash64("digest"), "blocks").alias("block")))

    everyone = groups.join(sizes, "lang").select(
        F.col("lang"), F.col("source").alias("other"), "base", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("for_block")).where("base > 0")
    sums = (priced.select("lang", "block", "source", "digest", "share").groupBy("lang", "block")
            .cogroup(everyone.select(F.col("lang").alias("for_lang"), F.col("lang"), "for_block", "other", "base").groupBy("for_lang", "for_block"))
            .applyInArrow(_compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own = priced.where("share > usual").select("lang", "source", "digest", F.call_function("div", _excess(F.col("share"), F.col("usual")), F.col("usual")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = own.withColumn("place", F.rank().over(best)).where(F.col("place") <= TOP_TERMS).drop("place")
    spellings = terms.where("first").select("lang", "digest", F.col("term").alias("item"))
    leading = leading.join(spellings, ["lang", "digest"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    ranked = pairs.union(leading).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
