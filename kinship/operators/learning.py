"""Models learned from the interaction data: bot scores, embeddings, segments."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.encoding import dense_ids
from kinship.operators.materialize import materialize
from kinship.schema import DATE, FROM, TO

FEATURES = [
    "log_rows",
    "log_tx_total",
    "log_contracts",
    "log_active_days",
    "log_tx_per_row",
    "log_max_tx",
    "log_rows_per_day",
    "log_contracts_per_day",
]


def wallet_features(tx: DataFrame) -> DataFrame:
    """Behaviour features per sending wallet, from the transaction rows only."""
    per = (
        tx.where(F.col(FROM).isNotNull())
        .groupBy(F.col(FROM).alias("wallet"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("tx_count"), F.lit(0)).alias("tx_total"),
            F.count_distinct(TO).alias("contracts"),
            F.size(F.collect_set(DATE)).alias("active_days"),
            F.coalesce(F.max("tx_count"), F.lit(0)).alias("max_tx"),
        )
    )
    days = F.greatest(F.col("active_days"), F.lit(1))
    return per.select(
        "wallet",
        F.log1p("rows").alias("log_rows"),
        F.log1p("tx_total").alias("log_tx_total"),
        F.log1p("contracts").alias("log_contracts"),
        F.log1p("active_days").alias("log_active_days"),
        F.log1p(F.col("tx_total") / F.col("rows")).alias("log_tx_per_row"),
        F.log1p("max_tx").alias("log_max_tx"),
        F.log1p(F.col("rows") / days).alias("log_rows_per_day"),
        F.log1p(F.col("contracts") / days).alias("log_contracts_per_day"),
    )


def wallet_labels(tags: DataFrame) -> DataFrame:
    """``wallet, label``: 1 when the wallet's latest tag is 'bot' (on a tie, 'bot' wins)."""
    order = Window.partitionBy("wallet_address").orderBy(F.desc("tagged_at"), F.desc(F.col("tag") == "bot"))
    latest = tags.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return latest.select(F.col("wallet_address").alias("wallet"), (F.col("tag") == "bot").cast("double").alias("label"))


@dataclass(frozen=True)
class BotModel:
    """Scores of every wallet, and the area under the ROC curve of the tagged ones, each held out once."""

    scores: DataFrame
    held_out_auc: float


def bot_classifier(tx: DataFrame, tags: DataFrame, folds: int = 5) -> BotModel:
    """Learn bot likelihood from tagged wallets; score every sending wallet.

    Wallets fall into ``folds`` parts by a hash of their address. Each part is
    scored by a model that learned from the tags of the other parts, so no score
    knows the wallet's own tag. Scores are 0 where no other part has both labels,
    and the area is NaN where the tags have only one.
    """
    fold = F.pmod(F.xxhash64("wallet", F.lit(20240101)), F.lit(folds)).cast("int")
    known = wallet_features(tx).join(wallet_labels(tags), "wallet", "left").withColumn("fold", fold)
    features = materialize(known)
    labelled = features.where(F.col("label").isNotNull())
    scored = []
    for k in range(folds):
        train, part = labelled.where(F.col("fold") != k), features.where(F.col("fold") == k)
        if train.select("label").distinct().count() < 2:
            scored.append(part.select("wallet", "label", F.lit(0.0).alias("bot_score")))
            continue
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=4, seed=3)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(train)
        scored.append(model.transform(part).select("wallet", "label", vector_to_array("probability")[1].alias("bot_score")))
    scores = materialize(reduce(DataFrame.unionByName, scored))
    judged = scores.where(F.col("label").isNotNull())
    area = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="bot_score")
    auc = area.evaluate(judged) if judged.select("label").distinct().count() > 1 else float("nan")
    return BotModel(scores.select("wallet", "bot_score"), auc)


def implicit_embeddings(binary: DataFrame, rank: int = 16, iterations: int = 10, reg: float = 0.05, seed: int = 7) -> DataFrame:
    """``kind, address, vector``: wallet and contract factors of the binary interaction matrix (implicit ALS)."""
    wallets = dense_ids(binary.select(F.col(FROM).alias("address")).distinct(), ["address"], "wid")
    contracts = dense_ids(binary.select(F.col(TO).alias("address")).distinct(), ["address"], "cid")
    ratings = (
        binary.select(FROM, TO)
        .distinct()
        .join(wallets.select(F.col("address").alias(FROM), "wid"), FROM)
        .join(contracts.select(F.col("address").alias(TO), "cid"), TO)
        .select(F.col("wid").cast("int").alias("user"), F.col("cid").cast("int").alias("item"), F.lit(1.0).alias("rating"))
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=True,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        seed=seed,
        checkpointInterval=5,
    )
    model = als.fit(ratings)
    users = model.userFactors.join(wallets.select(F.col("wid").cast("int").alias("id"), "address"), "id")
    items = model.itemFactors.join(contracts.select(F.col("cid").cast("int").alias("id"), "address"), "id")
    return users.select(F.lit("wallet").alias("kind"), "address", F.col("features").alias("vector")).unionByName(
        items.select(F.lit("contract").alias("kind"), "address", F.col("features").alias("vector"))
    )


def embedding_recall(binary: DataFrame, k: int = 10, rivals: int = 99, parts: int = 10, **settings) -> DataFrame:
    """One row, ``held_out, recall, popular_recall``: how well vectors rank contracts that they have not seen a wallet use.

    One edge in ``parts`` is held out, chosen by hash. Each is ranked among ``rivals`` random contracts that the wallet
    doesn't use; recall is the share that comes in the first ``k``. Ranking by popularity is the baseline. Edges whose wallet or
    contract has no other edge can't be ranked and count as missed by both.
    """
    binary = materialize(binary.select(FROM, TO).distinct())
    aside = F.pmod(F.xxhash64(FROM, TO), F.lit(parts)) == 0
    held, seen = binary.where(aside), materialize(binary.where(~aside))
    vectors = materialize(implicit_embeddings(seen, **settings))
    users = vectors.where("kind = 'wallet'").select(F.col("address").alias(FROM), F.col("vector").alias("own"))
    users = materialize(dense_ids(users, [FROM], "wallet"))
    uses = seen.groupBy(TO).agg(F.count(F.lit(1)).alias("uses"))
    items = vectors.where("kind = 'contract'").select(F.col("address").alias(TO), "vector").join(uses, TO)
    items = materialize(dense_ids(items, [TO], "place"))
    n = F.lit(max(items.count(), 1))
    drawn = F.explode(F.transform(F.sequence(F.lit(1), F.lit(rivals)), lambda i: F.pmod(F.xxhash64(FROM, TO, i), n)))
    # Each held edge has many rivals, which are carried as numbers and get their vectors last.
    numbered = lambda edges: edges.join(users.select(FROM, "wallet"), FROM).join(items.select(TO, "place"), TO)
    others = numbered(held).select("wallet", F.col("place").alias("sought"), drawn.alias("place"))
    others = others.join(numbered(binary).select("wallet", "place"), ["wallet", "place"], "left_anti")
    others = others.join(items, "place").select("wallet", "sought", F.col("vector").alias("other"), F.col("uses").alias("other_uses"))
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    sought = held.join(users, FROM).join(items, TO).select("wallet", F.col("place").alias("sought"), "own", product("own", "vector").alias("score"), "uses")
    ranked = sought.join(others, ["wallet", "sought"]).groupBy("wallet", "sought").agg(
        F.count_if(product("own", "other") >= F.col("score")).alias("before"), F.count_if(F.col("other_uses") >= F.col("uses")).alias("more_popular")
    )
    share = lambda place: (F.count_if(F.col(place) < k) / total).alias
    total = F.lit(float(max(held.count(), 1)))
    return ranked.agg(total.cast("long").alias("held_out"), share("before")("recall"), share("more_popular")("popular_recall"))


@dataclass(frozen=True)
class Segments:
    """Each wallet's segment, and the silhouette (-1 to 1, higher is clearer) of every number of segments tried."""

    wallets: DataFrame
    silhouettes: dict[int, float]


def wallet_clusters(embeddings: DataFrame, counts: tuple[int, ...] = (4, 8, 16), seed: int = 11) -> Segments:
    """k-means segments ``wallet, cluster`` of the unit-length wallet vectors, as many as give the clearest ones."""
    wallets = embeddings.where(F.col("kind") == "wallet")
    norm = F.sqrt(F.aggregate(F.col("vector"), F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform(F.col("vector"), lambda x: x / F.greatest(norm, F.lit(1e-12)))
    points = materialize(wallets.select(F.col("address").alias("wallet"), array_to_vector(unit).alias("features")))
    judge, found = ClusteringEvaluator(featuresCol="features", predictionCol="cluster"), {}
    for k in counts:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
        parted = model.transform(points)
        several = parted.select("cluster").distinct().count() > 1
        found[k] = (judge.evaluate(parted) if several else -1.0, parted)
    best = max(found, key=lambda k: found[k][0])
    return Segments(found[best][1].select("wallet", F.col("cluster").cast("int").alias("cluster")), {k: s for k, (s, _) in found.items()})
