"""Whether one classifier is better than another, or only by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.functions.losses import predicted_class
from gradwell.operators.running import totals_before
from gradwell.operators.scoring import binary_labels_only
from gradwell.session import fresh_path

#: The 97.5% point of the normal distribution.
Z = 1.959963984540054


def difference_interval(scored: DataFrame) -> DataFrame:
    """``(metric, value_a, value_b, difference, lower, upper)`` for ``error`` and ``auc``.

    ``scored`` has ``(path, pos, label, a, b)``: every example with its margins under both
    classifiers.  The bounds hold 95% of the differences that would be measured on as
    many examples drawn at random from these with replacement, the same for both.  No
    draw is made: each example's influence on the difference is exact, and a sum of
    many influences is normally distributed (DeLong's method for the area under the
    curve).  An example's influence on that area is the share of the other class that it
    outranks, scores being rounded to 9 decimals and ties counting half.  Without both
    classes the row of ``auc`` holds nulls.
    """
    spark = scored.sparkSession
    rounded = binary_labels_only(scored).select(
        "path", "pos", F.col("label").cast("int").alias("label"), *[F.round(m, 9).alias(m) for m in "ab"],
        *[(predicted_class(F.col(m)) != F.col("label")).cast("double").alias(f"wrong_{m}") for m in "ab"],
    )
    path = fresh_path(spark, "scored-examples")
    rounded.write.parquet(path)
    rows = spark.read.parquet(path)
    scores = rows.select("label", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in "ab"])))
    counts = scores.groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    ranked = totals_before(counts, ["model"], ["score"], ["pos", "neg"])
    totals = rows.agg(F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0")).first()
    n1, n0 = totals["n1"], totals["n0"]
    # The share of negatives below a score, and of positives above it.
    beaten = ranked.select("model", "score", F.struct(
        ((F.col("neg_before") + F.col("neg") / 2) / float(n0 or 1)).alias("neg"),
        (1 - (F.col("pos_before") + F.col("pos") / 2) / float(n1 or 1)).alias("pos"),
    ).alias("share"))
    beaten.write.parquet(f"{path}-shares")  # written, so that Spark knows whether the shares fit a broadcast
    shares = spark.read.parquet(f"{path}-shares")
    for m in "ab":
        of_model = shares.filter(F.col("model") == m).select(F.col("score").alias(m), F.col("share").alias(f"share_{m}"))
        rows = rows.join(of_model, m)
    wins = {m: F.when(F.col("label") == 1, F.col(f"share_{m}.neg")).otherwise(F.col(f"share_{m}.pos")) for m in "ab"}
    gap = wins["a"] - wins["b"]
    wrong = F.col("wrong_a") - F.col("wrong_b")
    positive = F.col("label") == 1
    r = rows.agg(
        F.count("*").alias("n"), F.avg("wrong_a").alias("error_a"), F.avg("wrong_b").alias("error_b"), F.var_pop(wrong).alias("error_var"),
        *[F.avg(F.when(positive, wins[m])).alias(f"auc_{m}") for m in "ab"],
        F.var_pop(F.when(positive, gap)).alias("var1"), F.var_pop(F.when(~positive, gap)).alias("var0"),
    ).first()
    both = bool(n0 and n1)
    variance = {"error": r["error_var"] / r["n"] if r["n"] else None, "auc": r["var1"] / n1 + r["var0"] / n0 if both else None}
    out = []
    for metric in ("error", "auc"):
        a, b, v = r[f"{metric}_a"], r[f"{metric}_b"], variance[metric]
        if v is None:
            out.append((metric, *[None] * 5))
        else:
            out.append((metric, a, b, a - b, a - b - Z * v**0.5, a - b + Z * v**0.5))
    return spark.createDataFrame(out, "metric string, value_a double, value_b double, difference double, lower double, upper double")
