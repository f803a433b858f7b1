"""URL filter: listed rules first, then a likelihood ratio of two character models.

The pages that the rules settle teach two smoothed Markov models, one of accepted and one of
rejected URLs. A URL that no rule fits is judged by the difference of its log-likelihoods
for each character, against a limit calibrated on settled URLs kept out of the training.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import stored

# Host and path prefix, and what happens to URLs that fit. The longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Letters, "0" for any digit, some signs, "~" for all else, and the mark before a URL.
SYMBOLS = string.ascii_lowercase + "0./-_~^"
CALIBRATION_PARTS = 5


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL column; empty without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(whole, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return _lower(host), path


def matching_rule(host: str, path: str, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins it."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((F.col(host) == name) | F.col(host).endswith("." + name))
                           & F.col(path).startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(pages: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of ``host`` and ``path`` with the two before it."""
    plain = F.translate(_lower(F.concat("host", "path")), string.digits, "0" * 10)
    marked = F.concat(F.lit("^^"), F.regexp_replace(plain, "[^a-z0./_-]", "~"))
    return (pages.select(*keep, marked.alias("marked")).where("length(marked) > 2")
            .select(*keep, F.explode(F.transform(
                F.sequence(F.lit(1), F.length("marked") - 2),
                lambda i: F.substring("marked", i, F.lit(3)))).alias("gram")))


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram, score``: log-likelihood of a gram's last character given the two before it,
    accepted less rejected.

    ``grams`` has ``gram, good, bad`` (counts). Each order is smoothed by the next lower one
    in the share of new characters that its context has shown (Witten-Bell), down to single
    characters and one count for each symbol. There are at most ``len(SYMBOLS) ** 3`` grams.
    """
    t = (grams.withColumn("last", F.substring("gram", 3, 1))
         .withColumn("pair", F.substring("gram", 2, 2)))
    for kind in ("good", "bad"):
        n = F.col(kind)

        def over(total: Column, *by: str) -> Column:
            return F.sum(total).over(Window.partitionBy(*by))

        t = (t.withColumn("c1", over(n, "last"))
             .withColumn("c2", over(n, "pair"))
             .withColumn("before1", F.substring("gram", 2, 1))
             .withColumn("before2", F.substring("gram", 1, 2))
             .withColumn("n1", over(n, "before1"))
             .withColumn("n2", over(n, "before2"))
             .withColumn("t2", over(F.when(n > 0, 1).otherwise(0), "before2"))
             .withColumn("first", F.row_number().over(
                 Window.partitionBy("pair").orderBy("gram")) == 1)
             .withColumn("t1", over(F.when(F.col("first") & (F.col("c2") > 0), 1).otherwise(0),
                                    "before1"))
             .withColumn("all", F.sum(n).over(Window.partitionBy(F.lit(0)))))
        p0 = (F.col("c1") + 1) / (F.col("all") + len(SYMBOLS))
        p1 = (F.col("c2") + (F.col("t1") + 1) * p0) / (F.col("n1") + F.col("t1") + 1)
        p2 = (n + (F.col("t2") + 1) * p1) / (F.col("n2") + F.col("t2") + 1)
        t = t.withColumn(f"p_{kind}", F.log(p2))
    return t.select("gram", (F.col("p_good") - F.col("p_bad")).alias("score"))


def _mean_scores(pages: DataFrame, scores: DataFrame) -> DataFrame:
    """``host, path, label, score``: the mean gram score of each distinct URL; those without
    a host and path are absent. The scores are bounded by the alphabet, so they are broadcast.
    """
    keep = ["host", "path", "label"]
    return (_grams(pages.select(keep).distinct(), *keep).join(F.broadcast(scores), "gram")
            .groupBy(keep).agg(F.avg("score").alias("score")))


def best_limit(scored: DataFrame) -> float:
    """The score from which on URLs are accepted: it parts ``allow`` from ``block`` best.

    Scores are counted in steps of a hundredth between -10 and 10; the limit lies halfway
    between the two steps that it parts. Without rows of both kinds it is 0.
    """
    step = F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) * 100).cast("int")
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("label") == "allow").alias("good"),
        F.count_if(F.col("label") == "block").alias("bad"))
    every = Window.partitionBy(F.lit(0))
    below = every.orderBy("step")
    shares = [F.sum(kind).over(below) / F.nullif(F.sum(kind).over(every), F.lit(0))
              for kind in ("bad", "good")]
    following = F.coalesce(F.lead("step").over(below), F.col("step") + 1)
    best = (steps.select("step", (shares[0] - shares[1]).alias("gain"),
                         ((F.col("step") + following) / 200).alias("limit"))
            .where("gain IS NOT NULL").orderBy(F.desc("gain"), "step").first())
    return 0.0 if best is None else best["limit"]


def judge_urls(pages: DataFrame, rules: Mapping[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``verdict`` is that of the longest fitting rule, else the models'. ``score`` is the mean
    log-likelihood difference for each character, given where no rule fits. A URL that is
    null or has no ``://`` has an empty host and path and scores 0. Rows pass through one to
    one, whatever their ids; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path("url")
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    label = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()],
                       F.lit(None).cast("string"))
    kept_out = F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_PARTS)) == 0
    ruled = (split.withColumn("rule", matching_rule("host", "path", rules))
             .withColumn("label", label).withColumn("kept_out", kept_out))

    # Grams that only unsettled URLs hold get counts of 0, so that every gram has a score.
    teaches = F.when(~F.col("kept_out"), F.col("label"))
    counts = (_grams(ruled.withColumn("teaches", teaches), "teaches").groupBy("gram")
              .agg(F.count_if(F.col("teaches") == "allow").alias("good"),
                   F.count_if(F.col("teaches") == "block").alias("bad")))
    scores = stored(gram_scores(counts), "url-grams")
    settled = ruled.where("label IS NOT NULL AND kept_out")
    limit = best_limit(_mean_scores(settled, scores))

    judged = _mean_scores(ruled.where("rule IS NULL"), scores).drop("label")
    score = F.when(F.col("rule").isNull(), F.coalesce("score", F.lit(0.0)))
    return (ruled.join(judged, ["host", "path"], "left").withColumn("score", score)
            .select("page_id", "host", "path", "rule",
                    F.coalesce("label", F.when(F.col("score") >= limit, "allow")
                               .otherwise("block")).alias("verdict"), "score"))
