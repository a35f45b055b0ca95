"""Themes of the public idea wall.

Ideas are compared by their words, each weighted by how few ideas use it. A
spherical k-means first finds several times as many small groups as themes are
wanted; groups are then merged, each time the two whose union stays tightest.
Small groups seldom straddle two themes, so the result hardly depends on where
the k-means started. Merging sees one centre per group, a number fixed by the
settings; all work on ideas is distributed.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import saved

THEMES = 12
GROUPS_PER_THEME = 4
TYPICAL_WORDS = 8
FEATURES = 1 << 14
LANGUAGES = ("french", "english")


def topic_words(text: Column) -> Column:
    """The distinct words of a text that can tell a topic: at least three letters,
    no web address and none of the stop words of the café's languages."""
    common = sorted({w for language in LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(language)})
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"https?://\S+|<[^>]*>", " ")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"(\p{L}{3,}(?:-\p{L}+)*)"), 1))
    return F.array_except(words, F.array(*map(F.lit, common)))


def merged(centres: np.ndarray, sizes: np.ndarray, themes: int) -> list[int]:
    """For each group the theme it ends up in. A group counts as `sizes` copies of its
    centre, a unit vector. The sum of two groups is shorter than both sums taken
    alone by what their union loses."""
    sums = dict(enumerate(centres * sizes[:, None]))
    members = {i: [i] for i in sums}
    while len(sums) > themes:
        keys = list(sums)
        held = np.array([sums[k] for k in keys])
        length = np.linalg.norm(held, axis=1)
        union = np.sqrt(np.maximum(length[:, None] ** 2 + length ** 2 + 2 * held @ held.T, 0))
        loss = length[:, None] + length - union
        np.fill_diagonal(loss, np.inf)
        a, b = (keys[i] for i in np.unravel_index(np.argmin(loss), loss.shape))
        sums[a] = sums[a] + sums.pop(b)
        members[a] += members.pop(b)
    theme_of = {group: theme for theme, groups in enumerate(members.values()) for group in groups}
    return [theme_of[i] for i in range(len(centres))]


def grouped(rows: DataFrame, themes: int, seed: int) -> DataFrame:
    """Rows with words (id, words) and the number of their theme."""
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True).transform(rows)
    weighted = IDF(inputCol="counts", outputCol="features").fit(counted).transform(counted)
    # A word that every idea has weighs nothing; such ideas have no direction.
    weighted = saved(weighted.where(F.array_max(vector_to_array("features")) > 0).drop("counts"), "idea-words")
    model: KMeansModel = KMeans(k=themes * GROUPS_PER_THEME, distanceMeasure="cosine", maxIter=30, seed=seed,
                                predictionCol="cluster").fit(weighted)
    centres = np.array(model.clusterCenters())
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    theme_of = merged(centres, np.array(model.summary.clusterSizes, dtype=float), themes)
    return model.transform(weighted).select("id", "words", F.get(F.array(*map(F.lit, theme_of)), "cluster").alias("_theme"))


def typical_words(rows: DataFrame, count: int = TYPICAL_WORDS) -> DataFrame:
    """One row per theme: its `ideas` and the `words` that tell it best from the
    others, those adding most to what the theme says about an idea's words."""
    sizes = rows.groupBy("_theme").agg(F.count("*").alias("ideas")).withColumn(
        "total", F.sum("ideas").over(Window.partitionBy()))  # one row per theme
    uses = rows.select("_theme", F.explode("words").alias("word")).groupBy("_theme", "word").agg(F.count("*").alias("n"))
    overall = Window.partitionBy("word")
    share = uses.withColumn("all", F.sum("n").over(overall)).join(F.broadcast(sizes), "_theme")
    gain = F.col("n") * F.log(F.col("n") * F.col("total") / (F.col("ideas") * F.col("all")))
    best = Window.partitionBy("_theme").orderBy(gain.desc(), "word")
    top = share.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= count)
    return top.groupBy("_theme", "ideas").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nth", "word"))), lambda w: w["word"]).alias("typical"))


def idea_themes(ideas: DataFrame, themes: int = THEMES, seed: int = 7) -> DataFrame:
    """id, theme, typical words and ideas of the theme, for every visible idea.

    Themes are numbered from 1, the largest first. Ideas without a telling word are
    theme 0, which has no typical words. There are fewer themes where there are
    fewer different ideas."""
    rows = saved(ideas.where("visible").select("id", topic_words(F.col("idee")).alias("words")), "idea-texts")
    telling = rows.where(F.size("words") > 0)
    if telling.select(F.count_distinct("words")).first()[0] < 2:
        found = telling.select("id", "words", F.lit(0).alias("_theme"))
    else:
        found = grouped(telling, themes, seed)
    found = saved(found, "idea-themes")
    ranked = typical_words(found).withColumn(
        "theme", F.row_number().over(Window.orderBy(F.desc("ideas"), "_theme")))  # one row per theme
    placed = found.join(F.broadcast(ranked), "_theme").select("id", "theme", "typical", "ideas")
    rest = rows.join(found, "id", "left_anti")
    return placed.unionByName(rest.select(
        "id", F.lit(0).alias("theme"), F.array().cast("array<string>").alias("typical"),
        F.lit(rest.count()).alias("ideas")))
