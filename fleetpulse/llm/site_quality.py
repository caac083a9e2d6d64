"""Quality classifier that also listens to where a document comes from.

Boosted trees judge each document by its statistics and by words that mark rejected
documents.  The judgements are averaged per host and per path within a host.  Sites differ
in size, so these averages are shrunk: a path's towards its host's, a host's towards the
overall one, by as much as the spread between sites of well-known quality suggests
(empirical Bayes).  A document's final odds combine its own evidence with those of its
neighbours; its own share is taken out of the averages first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.boosting import Forest, fit
from fleetpulse.llm.quality_rules import LOWERING, labelled_sample, measure
from fleetpulse.llm.tables import documents, free_name, saved
from fleetpulse.llm.words import Texts, batches

BUCKETS = 1 << 18


@dataclass
class Evidence:
    """Log-odds of a good document given each hashed word, and trees over a document's totals."""

    words: np.ndarray
    forest: Forest | None = None

    def features(self, texts: list[bytes]) -> np.ndarray:
        _, x = measure(texts)
        t = Texts([text.lower() for text in texts])
        odds = self.words[(t.word_hashes() % np.uint64(BUCKETS)).astype(np.int64)]
        n = np.maximum(t.n_words, 1)
        total = lambda w: np.bincount(t.text_of_word, w, len(texts))
        bad = odds < -2
        return np.column_stack([x, total(bad), total(bad) / n, total(np.where(bad, odds, 0)), total(odds) / n])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least_documents: int = 8) -> Evidence:
    """Fit on at most ``sample_rows`` labelled documents; good means quality 1 and not toxic.

    All of the sample tells which words mark bad documents (words met in fewer than
    ``least_documents`` say nothing) and fits the trees.  To fit them, each half is judged by
    the words of the other one, so that no document's own label is among its evidence.
    """
    good = (F.col("quality") > 0) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    half = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(2)).cast("int")
    sample = saved(labelled_sample(docs, labels, good, sample_rows).withColumn("half", half), "labelled")
    sums_of = ["bad0", "good0", "bad1", "good1"]

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, BUCKETS + 1), np.int64)
        for part in parts:
            for first, texts in batches(part["text"]):
                t = Texts([text.lower() for text in texts])
                word = (t.word_hashes() % np.uint64(BUCKETS)).astype(np.int64)
                once = np.unique(t.text_of_word * BUCKETS + word)
                classes = (2 * part["half"] + part["good"]).to_numpy()[first:first + len(texts)]
                for c in range(4):
                    sums[c, :BUCKETS] += np.bincount(once[classes[once // BUCKETS] == c] % BUCKETS, minlength=BUCKETS)
                    sums[c, BUCKETS] += int((classes == c).sum())
        own = np.flatnonzero(sums.any(0))
        yield pd.DataFrame({"bucket": own, **{c: sums[k, own] for k, c in enumerate(sums_of)}})

    table = (sample.mapInPandas(count, "bucket int, bad0 long, good0 long, bad1 long, good1 long").groupBy("bucket")
             .agg(*(F.sum(c).alias(c) for c in sums_of))
             .where((F.col("bad0") + F.col("good0") + F.col("bad1") + F.col("good1") >= least_documents) | (F.col("bucket") == BUCKETS)).toPandas())
    seen = np.zeros((2, 2, BUCKETS + 1))
    seen[:, :, table["bucket"]] = table[sums_of].to_numpy().T.reshape(2, 2, -1)

    def learned(seen: np.ndarray) -> Evidence:
        rate = (seen[:, :-1] + 0.5) / (seen[:, -1:] + 1)
        return Evidence(np.where(seen[:, :-1].sum(0) >= least_documents, np.log(rate[1] / rate[0]), 0).astype(np.float32))

    out, other = learned(seen.sum(0)), [learned(seen[1]), learned(seen[0])]

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for h in (0, 1):
                of_half = part[part["half"] == h]
                for first, texts in batches(of_half["text"]):
                    own = of_half.iloc[first:first + len(texts)]
                    yield pd.DataFrame({"x": list(other[h].features(texts)), "good": own["good"].to_numpy(), "doc_id": own["doc_id"].to_numpy()})

    got = sample.mapInPandas(rows, "x array<double>, good int, doc_id long").toPandas()
    got = got.sort_values(["doc_id", "good"])
    width = out.features([b""]).shape[1]
    out.forest = fit(np.array(got["x"].tolist(), float).reshape(-1, width), got["good"].to_numpy(float),
                     {**LOWERING, width - 4: -1, width - 3: -1, width - 2: 1})
    return out


def own_quality(evidence: Evidence):
    """A column function of the text: the probability that the document is good, by itself."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        parts = [1 / (1 + np.exp(-evidence.forest.score(evidence.features(texts)))) for _, texts in batches(text)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score


def _prior_size(groups: DataFrame, mean: str, around: Column) -> float:
    """How many documents the level above counts for: the less sites differ, the more."""
    r = groups.agg(F.sum("n").alias("n"), F.count("*").alias("sites"),
                   F.sum(F.col("n") * F.pow(F.col(mean) - around, F.lit(2))).alias("between"),
                   F.sum(F.col("squares") - F.col("n") * F.pow(F.col(mean), F.lit(2))).alias("within")).first()
    if not r["n"] or r["n"] <= r["sites"]:
        return 100.0
    noise = max(r["within"] / (r["n"] - r["sites"]), 1e-9)
    spread = (r["between"] - noise * r["sites"]) / r["n"]
    return float(min(1e6, noise / spread)) if spread > 0 else 1e6


def with_site_quality(docs: DataFrame, evidence: Evidence, host: str = "source", path: str = "lang",
                      weight: float = 0.5, least: float = 0.5) -> DataFrame:
    """``docs`` with one more column, the struct ``site_quality``: ``own``, ``site``, ``score`` and ``kept``.

    ``host`` and ``path`` name the columns that say where a document comes from; nulls are a
    site of their own.  ``weight`` is how much the neighbours' odds count.  Null and empty
    texts are judged like any other.  If ``docs`` has a column ``site_quality``, the new one gets
    another name; it is always the last.
    """
    out = free_name(docs, "site_quality")
    key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    own = own_quality(evidence)(F.col("text"))
    sites = saved(docs.select(key(host).alias("_host"), key(path).alias("_path"), own.alias("p")).groupBy("_host", "_path")
                  .agg(F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")), "sites")
    hosts = sites.groupBy("_host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    all_docs = hosts.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    overall = all_docs["total"] / all_docs["n"] if all_docs["n"] else 0.5
    k_host = _prior_size(hosts.withColumn("mean", F.col("total") / F.col("n")), "mean", F.lit(overall))
    pairs = sites.join(hosts.select("_host", F.col("n").alias("host_n"), F.col("total").alias("host_total")), "_host")
    k_path = _prior_size(pairs.withColumn("mean", F.col("total") / F.col("n")), "mean", F.col("host_total") / F.col("host_n"))

    odds = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    p = F.col("_own")
    of_host = (F.col("_site.host_total") - p + k_host * overall) / (F.col("_site.host_n") - 1 + k_host)
    of_path = (F.col("_site.total") - p + k_path * of_host) / (F.col("_site.n") - 1 + k_path)
    site = F.least(F.greatest(of_path, F.lit(0.01)), F.lit(0.99))
    score = 1 / (1 + F.exp(-(odds(p) + weight * (odds(site) - float(np.log(max(overall, 1e-9) / max(1 - overall, 1e-9)))))))
    names = docs.columns
    return (docs.withColumns({"_own": own, "_host": key(host), "_path": key(path)})
            .join(pairs.select("_host", "_path", F.struct("n", "total", "host_n", "host_total").alias("_site")), ["_host", "_path"])
            .withColumn(out, F.struct(p.alias("own"), site.alias("site"), score.alias("score"), (score >= least).alias("kept")))
            .select(*names, out))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    judged = with_site_quality(docs, train(docs, labels))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Own, site and final quality of every document of a store."""
    docs = documents(spark, folder)
    out = with_site_quality(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return out.select("doc_id", "source", "lang", "site_quality.*")
