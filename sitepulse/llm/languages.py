"""The language of texts, from their letters and from what is known of where they come from."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import arrays, tables
from sitepulse.llm.page_text import host_of
from sitepulse.sources.raw import read_table

#: Different texts of each language that a model is fitted on, at most about so many.
SAMPLE_TEXTS = 2000
#: Bytes of text scored at a time; each takes some 30 bytes of memory meanwhile.
_SCORED_BYTES = 1 << 20
#: Three letters in a row are one of so many: 26 letters, 37 codes for other bytes, and anything else.
_GRAMS = 1 << 18
_LETTERS = np.zeros(256, np.int32)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:] = 27 + np.arange(128) % 37
#: Name of texts that are in none of the model's languages.
UNKNOWN = "und"
#: Neighbouring grams say much the same, so each counts for less than one.
_WEIGHT = 0.3
#: How much better than any language "none of them" must fit: a few letters can't show it, so origin decides there.
_DOUBT = 30.0
#: Rows that the prior of a wider group (site for a host, everything for a site) counts for.
_PRIOR_ROWS = 10.0


@dataclass(frozen=True)
class Model:
    """Log probability of each gram in each language; the last one, ``UNKNOWN``, finds all equally likely."""

    languages: list[str]
    weights: np.ndarray

    def fits(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text (rows) in each language (columns), and its number of grams."""
        data, offsets = arrays.flat_text(column)
        grams = _grams(data, offsets)
        fits = []
        for weights in [*self.weights, (np.arange(_GRAMS) > 0).astype(np.float32)]:
            sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
            fits.append(sums[offsets[1:]] - sums[offsets[:-1]])
        fits[-2] -= _DOUBT
        return np.stack(fits[:-1], 1), fits[-1]


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ones before and after it, as if every text stood between spaces."""
    codes = _LETTERS[data]
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    edges = offsets[(offsets > 0) & (offsets < len(codes))]
    before[edges] = after[edges - 1] = 0
    return before << 12 | codes << 6 | after


def fitted(texts: DataFrame) -> Model:
    """A model from texts (text, language).

    Of each language, the different texts with the smallest hashes are taken, up
    to a bound, so that a rare language is in the model however many other texts
    there are, and a text counts once however often it occurs.
    """
    texts = texts.where("language is not null and text is not null").select("language", "text", F.xxhash64("text").alias("hash"))
    below = texts.groupBy("language").agg((F.lit(float(SAMPLE_TEXTS << 32)) / F.approx_count_distinct("hash")).alias("below"))
    drawn = texts.join(F.broadcast(below), "language").where(F.shiftrightunsigned("hash", 32) < F.col("below")).select("language", "text", "hash")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop a task's repeats here, so that few of a common text's copies are sorted and sent."""
        seen = set()
        for batch in batches:
            new = []
            for key in zip(batch.column("language").to_pylist(), batch.column("hash").to_pylist(), strict=True):
                new.append(key not in seen)
                seen.add(key)
            yield batch.filter(pa.array(new, pa.bool_()))

    sample = drawn.mapInArrow(first, drawn.schema).dropDuplicates(["language", "hash"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("language").to_pylist())
            for language in np.unique(languages):
                grams, times = np.unique(_grams(*arrays.flat_text(batch.column("text").filter(pa.array(languages == language)))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(language)] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(times)], ["language", "gram", "times"])

    rows = sample.select("language", "text").mapInArrow(count, "language string, gram long, times long").where("gram > 0").groupBy("language", "gram").agg(F.sum("times").alias("times"))
    found = rows.groupBy("language").agg(F.collect_list("gram").alias("grams"), F.collect_list("times").alias("times")).orderBy("language").collect()
    weights = []
    for r in found:
        counts = np.full(_GRAMS, 0.01)
        counts[r.grams] += r.times
        weights.append(np.log(counts / counts.sum()))
    weights.append(np.full(_GRAMS, -np.log(1 << 14)))
    weights = np.stack(weights).astype(np.float32)
    weights[:, 0] = 0
    return Model([*(r.language for r in found), UNKNOWN], weights)


def _evidence(origins: DataFrame, languages: list[str]) -> DataFrame:
    """What a text's origin says: log odds by language for each (host, declared, suffix).

    ``origins`` counts texts by origin and by the language their letters fit best.
    A host's shares lean on its site's, and those on all texts', the more the
    fewer rows it has.
    """
    languages = origins.sparkSession.createDataFrame([(x,) for x in languages], "language string")
    counts = tables.stored(origins.select("host", "site", "declared", "suffix").distinct().join(F.broadcast(languages))
                           .join(origins, ["host", "site", "declared", "suffix", "language"], "left").na.fill(0, ["n"]))

    def shares(keys: list[str], name: str) -> DataFrame:
        by = counts.groupBy(*keys, "language").agg(F.sum("n").alias(f"{name}_n"))
        return by.join(counts.groupBy(*keys).agg(F.sum("n").alias(f"{name}_all")), keys) if keys else by.join(F.broadcast(counts.agg(F.sum("n").alias("all_all"))))

    rows = counts
    for keys, name in (([], "all"), (["site"], "site"), (["host"], "host"), (["declared"], "declared"), (["suffix"], "suffix")):
        rows = rows.join(shares(keys, name), [*keys, "language"])
    lean = lambda name, wider: (F.col(f"{name}_n") + _PRIOR_ROWS * wider) / (F.col(f"{name}_all") + _PRIOR_ROWS)
    everywhere = (F.col("all_n") + 1) / (F.col("all_all") + 10)
    log_odds = [F.log(lean("host", lean("site", everywhere)))]
    log_odds += [F.log(lean(name, everywhere) / everywhere) for name in ("declared", "suffix")]  # P(declared | language), up to a factor
    score = reduce(Column.__add__, log_odds)
    return rows.groupBy("host", "site", "declared", "suffix").agg(F.map_from_entries(F.collect_list(F.struct("language", score.alias("score")))).alias("evidence"))


def with_language(rows: DataFrame, model: Model, text: Column, declared: Column, host: Column) -> DataFrame:
    """Add ``language``, ``confidence`` and ``recognised`` to rows.

    The likelihood of the text's letters is combined, by Bayes' rule, with the
    declared language, the suffix of the host and how often the languages occur
    on the host, its site and everywhere. Those shares come from all rows.
    ``recognised`` is false for texts without letters and for those whose letters
    fit none of the model's languages; their ``language`` is ``und``.

    Null texts are empty; null or odd declarations and hosts are values like any
    other. An empty table gives an empty result. All columns are kept; rows must
    not already have the new ones.
    """
    plain = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit(""))
    host = plain(host)
    own = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), text.alias("text"), host.alias("host"), F.substring_index(host, ".", -2).alias("site"),
                      F.regexp_extract(plain(declared), "^[a-z]*", 0).alias("declared"), F.regexp_extract(host, r"\.([^.]*)$", 1).alias("suffix"))
    keys = ["host", "site", "declared", "suffix"]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release()
        for batch in batches:
            for part in arrays.slices(batch, "text", _SCORED_BYTES):
                fits, grams = model.fits(part.column("text"))
                own = pa.array(np.array(model.languages)[fits.argmax(1)])
                yield part.select(keys).append_column("language", own).filter(pa.array(grams > 0)) if isinstance(part, pa.Table) else pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keys), own], [*keys, "language"]).filter(pa.array(grams > 0))

    origins = tables.stored(own.select("text", *keys).mapInArrow(best, "host string, site string, declared string, suffix string, language string").groupBy(*keys, "language").agg(F.count("*").alias("n")))
    evidence = tables.stored(_evidence(origins, model.languages))

    @F.arrow_udf("struct<language: string, confidence: double, recognised: boolean>")
    def decide(texts: pa.Array, evidence: pa.Array) -> pa.Array:
        """Only texts and evidence come here; the rows they belong to stay in Spark."""
        arrays.release()
        found = []
        for part in arrays.slices(pa.table([texts, evidence], ["text", "evidence"]), "text", _SCORED_BYTES):
            fits, grams = model.fits(part.column("text"))
            prior = [dict(x) if x else {} for x in part.column("evidence").to_pylist()]
            score = fits * _WEIGHT + np.array([[x.get(k, 0.0) for k in model.languages] for x in prior]).reshape(fits.shape)
            chance = np.exp(score - score.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            top = chance.argmax(1)
            known = (grams > 0) & (top < len(model.languages) - 1)
            language = np.where(known, np.array(model.languages)[top], UNKNOWN)
            found.append(pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(chance.max(1)), pa.array(known)], ["language", "confidence", "recognised"]))
        return pa.concat_arrays(found)

    return own.join(evidence, keys, "left").select("row", decide("text", "evidence").alias("found")).select("row.*", "found.*")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page; the model is fitted on documents with a known language."""
    model = fitted(read_table(spark, data_dir, "documents").select("text", F.col("lang").alias("language")))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    return with_language(pages, model, text, declared, host_of("url")).drop("html")
