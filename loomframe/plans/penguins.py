"""Penguin field survey: cleaning raw text measures, record validation and species models.

Measures arrive as text (numbers, 'NA', '' or NULL). Cleaning turns the null tokens into
NULL, keeps complete rows and types the measures. Train/test splits hash the sample id with
a seed, so they are stable under repartitioning and task retries.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomframe.functions import to_double, unit_hash
from loomframe.operators import models as M
from loomframe.operators.relational import first_by
from loomframe.session import cut_lineage, input_tag, output_location
from loomframe.sources import read_table, save_table

MEASURES = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
TEXT_COLUMNS = ["species", "island"] + MEASURES + ["sex"]
NULL_TOKENS = ["", "NA", "null"]
SPECIES = ["Rockhopper", "Macaroni", "Royal"]
ISLANDS = ["Nordholm", "Skerra", "Vantoy"]
SEXES = ["MALE", "FEMALE"]
DATABASE = "penguins"


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "penguin_samples")


def clean_samples(raw: DataFrame) -> DataFrame:
    """Null tokens ('', 'NA', 'null') to NULL in every text column, complete rows only, measures
    typed as DOUBLE (a complete row with an unreadable measure is dropped too)."""
    nulled = raw.withColumns({c: F.when(F.col(c).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))
                              for c in TEXT_COLUMNS})
    complete = nulled.na.drop(subset=["sample_id"] + TEXT_COLUMNS)
    typed = complete.withColumns({m: to_double(m) for m in MEASURES})
    return typed.na.drop(subset=MEASURES)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_samples(raw_samples(spark, data_dir))


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """80/20 train/test split by a seeded hash of sample_id (seed 42)."""
    return M.hash_split(df, "sample_id", 0.2, 42)


def penguin_clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species counts before and after cleaning; the cleaned typed table is written for model jobs."""
    raw = raw_samples(spark, data_dir)
    cleaned = save_table(clean_samples(raw), DATABASE, "clean_samples")
    before = raw.groupBy("species").agg(F.count(F.lit(1)).alias("raw"))
    after = cleaned.groupBy("species").agg(F.count(F.lit(1)).alias("clean"))
    return (before.join(after, "species", "left")
            .select("species", "raw", F.coalesce("clean", F.lit(0)).cast("bigint").alias("clean")))


def penguin_validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each raw row ('missing:COL' or 'domain:COL', in column order) instead of failing."""
    raw = raw_samples(spark, data_dir)
    domains = {"species": SPECIES, "island": ISLANDS, "sex": SEXES}
    checks = []
    for c in TEXT_COLUMNS:
        v = F.col(c)
        missing = v.isNull() | v.isin("", "NA")
        if c in domains:
            bad = ~v.isin(domains[c])
        else:
            x = to_double(c)
            bad = x.isNull() | (x <= 0)
        checks.append(F.when(missing, F.lit(f"missing:{c}")).when(bad, F.lit(f"domain:{c}")))
    problems = F.array_compact(F.array(*checks))
    return raw.select("sample_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def parse_split_requests(requests: DataFrame, text_col: str = "request") -> DataFrame:
    """Split-orient JSON requests ``{"columns": [...], "data": [[...], ...]}`` of strings to typed
    penguin rows (sample_id BIGINT, measures DOUBLE; 'NA', '' or junk give NULL)."""
    parsed = requests.select(F.from_json(F.col(text_col), "columns array<string>, data array<array<string>>").alias("j"))
    rows = parsed.select(F.col("j.columns").alias("cols"), F.explode("j.data").alias("vals"))
    rec = rows.select(F.map_from_arrays("cols", "vals").alias("m"))

    def field(name):
        return F.try_element_at("m", F.lit(name))

    return rec.select(
        field("sample_id").try_cast("bigint").alias("sample_id"),
        field("species").alias("species"), field("island").alias("island"),
        *[to_double(field(m)).alias(m) for m in MEASURES],
        field("sex").alias("sex"))


FEATURE_NUMERIC = MEASURES
FEATURE_CATEGORICAL = ["island", "sex"]


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model trained on the tables of ``data_dir`` is kept."""
    return output_location(spark, "models", f"penguin_{name}_{input_tag(data_dir)}")


def _estimators():
    return {
        "logistic": LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=10, regParam=0.1,
                                       family="multinomial"),
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=100, maxDepth=5, seed=42),
    }


def _decoder(model: PipelineModel) -> IndexToString:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_species", labels=labels)


def _source_column(attr_name: str) -> str:
    for c in FEATURE_NUMERIC:
        if attr_name == c:
            return c
    for c in FEATURE_CATEGORICAL:
        if attr_name.startswith(f"{c}_vec"):
            return c
    return attr_name


def _top_feature(model: PipelineModel, sample: DataFrame) -> str:
    forest = model.stages[-1]
    meta = model.transform(sample.limit(1)).schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {}
    for group in meta.values():
        for a in group:
            names[a["idx"]] = a["name"]
    imp = forest.featureImportances.toArray()
    best = int(np.argmax(imp))
    return _source_column(names.get(best, str(best)))


def penguin_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and a random forest on the cleaned survey (labels indexed by
    frequency, island and sex one-hot encoded, fitted on training rows only), evaluate on the
    held-out rows, and save each fitted pipeline (preprocessing with its model)."""
    train, test = split(clean(spark, data_dir))
    train, test = cut_lineage(train), cut_lineage(test)
    n_train, n_test = train.count(), test.count()
    rows = []
    for name, est in _estimators().items():
        model = M.fit_pipeline(train, M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species"), est)
        model.write().overwrite().save(model_path(spark, data_dir, name))
        pred = _decoder(model).transform(model.transform(test))
        acc = M.accuracy(pred)
        top = _top_feature(model, test) if name == "forest" else None
        rows.append((name, n_train, n_test, acc, top))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, accuracy double, top_feature string")


def score_batch(model_dir: str, df: DataFrame) -> DataFrame:
    """Score raw survey rows (a table or a stream) with a saved pipeline, decoding species names.

    Rows failing cleaning are kept with a NULL prediction and reason 'incomplete'.
    """
    model = PipelineModel.load(model_dir)
    nulled = df.withColumns({c: F.when(F.col(c).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))
                             for c in TEXT_COLUMNS})
    ok = F.lit(True)
    for c in ["sample_id"] + TEXT_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    for m in MEASURES:
        ok = ok & to_double(m).isNotNull()
    flagged = nulled.withColumn("_ok", ok)
    good = flagged.where("_ok").withColumns({m: to_double(m) for m in MEASURES})
    scored = _decoder(model).transform(model.transform(good.withColumn("species", F.lit(model.stages[0].labels[0]))))
    scored = scored.select("sample_id", F.col("predicted_species"),
                           F.array_max(vector_to_array("probability")).alias("probability"),
                           F.lit(None).cast("string").alias("reason"))
    bad = flagged.where(~F.col("_ok")).select("sample_id", F.lit(None).cast("string").alias("predicted_species"),
                                              F.lit(None).cast("double").alias("probability"),
                                              F.lit("incomplete").alias("reason"))
    return scored.unionByName(bad)


def penguin_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved forest pipeline (training it first if absent) and score every raw row."""
    path = model_path(spark, data_dir, "forest")
    try:
        PipelineModel.load(path)
    except Exception:
        penguin_train_evaluate(spark, data_dir)
    return score_batch(path, raw_samples(spark, data_dir))


def _scaled_stages():
    return M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species", scale=True)


def penguin_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy leaderboard of several classifiers on one shared split."""
    train, test = split(clean(spark, data_dir))
    train, test = cut_lineage(train), cut_lineage(test)
    major = train.groupBy("species").agg(F.count(F.lit(1)).alias("n")).agg(
        first_by("species", -F.col("n"), F.col("species"))).first()[0]
    rows = [("majority", test.agg(F.avg((F.col("species") == F.lit(major)).cast("double"))).first()[0] or 0.0)]
    base = dict(featuresCol="features", labelCol="label_idx")
    estimators = {
        "logistic": LogisticRegression(**base, maxIter=100, family="multinomial"),
        "tree": DecisionTreeClassifier(**base, maxDepth=5, seed=42),
        "forest": RandomForestClassifier(**base, numTrees=100, maxDepth=5, seed=42),
        "naive_bayes": NaiveBayes(**base, modelType="gaussian"),
        "linear_svm": OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), **base),
        "mlp": MultilayerPerceptronClassifier(**base, layers=[1, 8, 3], maxIter=100, seed=42),
    }
    stages = _scaled_stages()
    prep = M.fit_pipeline(train, stages, None)
    width = prep.transform(train.limit(1)).select("features").first()[0].size
    estimators["mlp"].setLayers([width, 8, len(prep.stages[0].labels)])
    for name, est in estimators.items():
        model = M.fit_pipeline(train, stages, est)
        rows.append((name, M.accuracy(model.transform(test))))
    board = spark.createDataFrame(rows, "model string, accuracy double")
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("model").asc())).cast("int")
    return board.select(rank.alias("rank"), "model", "accuracy")


def penguin_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and per-true-class shares of the forest's test predictions (all 9 pairs)."""
    train, test = split(clean(spark, data_dir))
    model = M.fit_pipeline(train, M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species"),
                           _estimators()["forest"])
    pred = _decoder(model).transform(model.transform(test)).select(F.col("species").alias("actual"),
                                                                   F.col("predicted_species").alias("predicted"))
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    labels = F.array(*[F.lit(s) for s in SPECIES])
    grid = spark.range(1).select(F.explode(labels).alias("actual")).select("actual", F.explode(labels).alias("predicted"))
    full = grid.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    per = F.sum("count").over(Window.partitionBy("actual"))
    return full.select("actual", "predicted", "count", F.when(per > 0, F.col("count") / per).otherwise(F.lit(0.0)).alias("share"))


def penguin_kmeans_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of standardised measures scored against species: purity, inverse
    purity and silhouette."""
    z, _ = M.standardize_columns(clean(spark, data_dir), MEASURES)
    feats = VectorAssembler(inputCols=[f"z_{m}" for m in MEASURES], outputCol="features").transform(z)
    feats = cut_lineage(feats)
    model = KMeans(k=3, seed=42, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats)
    sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                              distanceMeasure="squaredEuclidean").evaluate(assigned)
    cells = assigned.groupBy("cluster", "species").agg(F.count(F.lit(1)).alias("c"))
    n = assigned.count()
    purity = cells.groupBy("cluster").agg(F.max("c").alias("m")).agg(F.sum("m")).first()[0]
    inverse = cells.groupBy("species").agg(F.max("c").alias("m")).agg(F.sum("m")).first()[0]
    return spark.createDataFrame([(n, purity / n, inverse / n, float(sil))],
                                 "n bigint, purity double, inverse_purity double, silhouette double")


def penguin_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes species prediction (uniform priors) for sample_id divisible by 5."""
    c = clean(spark, data_dir)
    train, test = c.where(F.col("sample_id") % 5 != 0), c.where(F.col("sample_id") % 5 == 0)
    return M.gaussian_nb_scores(train, test, MEASURES, "species").select("sample_id", "species", "predicted")


def penguin_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority species of the five nearest training penguins on standardised measures."""
    c = clean(spark, data_dir)
    train, test = c.where(F.col("sample_id") % 5 != 0), c.where(F.col("sample_id") % 5 == 0)
    zt, stats = M.standardize_columns(train, MEASURES, prefix="z_")
    zs, _ = M.standardize_columns(test, MEASURES, stats_from=train, prefix="z_")
    feats = [f"z_{m}" for m in MEASURES]
    pred = M.knn_predict(zt.select("sample_id", "species", *feats), zs.select("sample_id", *feats), feats,
                         "species", "sample_id", 5)
    return test.select("sample_id", "species").join(pred, "sample_id", "left")


def penguin_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information gain in bits of island and of sex about species."""
    c = clean(spark, data_dir).select("species", "island", "sex")
    long = c.select("species", F.inline(F.array(F.struct(F.lit("island").alias("feature"), F.col("island").alias("v")),
                                               F.struct(F.lit("sex").alias("feature"), F.col("sex").alias("v")))))
    cells = long.groupBy("feature", "v", "species").agg(F.count(F.lit(1)).alias("c"))
    per_v = cells.groupBy("feature", "v").agg(F.sum("c").alias("nv"))
    j = cells.join(per_v, ["feature", "v"])
    h_cond = j.groupBy("feature", "v", "nv").agg(F.sum(-(F.col("c") / F.col("nv")) * F.log2(F.col("c") / F.col("nv"))).alias("h"))
    n = c.count()
    tot = c.groupBy("species").agg(F.count(F.lit(1)).alias("c"))
    h = tot.agg(F.sum(-(F.col("c") / n) * F.log2(F.col("c") / n))).first()[0] or 0.0
    return h_cond.groupBy("feature").agg(
        F.count(F.lit(1)).alias("values"),
        (F.lit(h) - F.sum(F.col("nv") / n * F.col("h"))).alias("gain"))


def penguin_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (sample deviation) of the four measures and the body mass restored from its z-score."""
    z, stats = M.standardize_columns(clean(spark, data_dir), MEASURES)
    m, s = stats["body_mass_g"]
    restored = F.col("z_body_mass_g") * F.lit(s) + F.lit(m)
    return z.select("sample_id", *[f"z_{c}" for c in MEASURES], restored.alias("restored_body_mass_g"))


def penguin_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised measures: eigenvalues, explained ratio, loadings.

    The 4 x 4 sample covariance is one distributed aggregation; its eigen-decomposition is
    model-sized work on the driver. Each component is signed so its largest loading is positive.
    """
    z, _ = M.standardize_columns(clean(spark, data_dir), MEASURES)
    zc = [f"z_{m}" for m in MEASURES]
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    row = z.agg(*[F.covar_samp(zc[i], zc[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    cov = np.zeros((4, 4))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    out = []
    total = float(vals.sum())
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((k, float(vals[idx]), float(vals[idx]) / total, [float(x) for x in v]))
    return spark.createDataFrame(out, "component int, eigenvalue double, explained_ratio double, loadings array<double>")


def penguin_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold (sample_id mod 5) training and validation accuracy of logistic regression and
    trees of depth 1 to 10; the best tree depth is marked."""
    c = cut_lineage(clean(spark, data_dir).withColumn("fold", (F.col("sample_id") % 5).cast("int")))
    base = dict(featuresCol="features", labelCol="label_idx")
    models = {"logistic": LogisticRegression(**base, maxIter=100, family="multinomial")}
    for d in range(1, 11):
        models[f"tree_d{d}"] = DecisionTreeClassifier(**base, maxDepth=d, seed=42)
    stages = M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species")
    acc = {name: ([], []) for name in models}
    for f in range(5):
        prep = M.fit_pipeline(c.where(F.col("fold") != f), stages, None)
        both = cut_lineage(prep.transform(c).select("features", "label_idx", (F.col("fold") == f).alias("valid")))
        train = both.where(~F.col("valid"))
        for name, est in models.items():
            scored = est.fit(train).transform(both)
            res = {r["valid"]: r["a"] for r in scored.groupBy("valid").agg(
                F.avg((F.col("prediction") == F.col("label_idx")).cast("double")).alias("a")).collect()}
            acc[name][0].append(res.get(False, 0.0))
            acc[name][1].append(res.get(True, 0.0))
    rows = [(name, float(np.mean(tr)), float(np.std(tr, ddof=1)), float(np.mean(va)), float(np.std(va, ddof=1)))
            for name, (tr, va) in acc.items()]
    trees = [r for r in rows if r[0].startswith("tree_d")]
    best = max(trees, key=lambda r: (r[3], -int(r[0][6:])))[0]
    out = [r + (r[0] == best,) for r in rows]
    return spark.createDataFrame(out, "model string, train_mean double, train_sd double, valid_mean double, "
                                      "valid_sd double, best boolean")


LEARNING_FRACTIONS = [0.1, 0.2, 0.4, 0.6, 0.8, 1.0]


def penguin_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of logistic regression on nested, growing shares of the training rows."""
    train, test = split(clean(spark, data_dir))
    train = cut_lineage(train.withColumn("_u", unit_hash(7, "sample_id")))
    test = cut_lineage(test)
    rows = []
    for frac in LEARNING_FRACTIONS:
        sub = train.where(F.col("_u") < frac) if frac < 1.0 else train
        n = sub.count()
        est = LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=100, family="multinomial")
        model = M.fit_pipeline(sub, M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species"), est)
        rows.append((frac, n, M.accuracy(model.transform(test))))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, accuracy double")


def penguin_decision_grid(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Forest predictions over a steps x steps grid of culmen length and depth (min to max)."""
    c = clean(spark, data_dir)
    feats = ["culmen_length_mm", "culmen_depth_mm"]
    est = RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=100, maxDepth=5, seed=42)
    model = M.fit_pipeline(c, M.feature_stages(feats, [], "species"), est)
    ext = c.agg(*[F.min(f).alias(f"lo_{f}") for f in feats], *[F.max(f).alias(f"hi_{f}") for f in feats]).first()
    grid = spark.range(steps * steps).select((F.col("id") % steps).cast("int").alias("gx"),
                                             (F.col("id") / steps).cast("int").alias("gy"))
    for f, g in zip(feats, ["gx", "gy"]):
        lo, hi = ext[f"lo_{f}"], ext[f"hi_{f}"]
        grid = grid.withColumn(f, F.lit(lo) + F.col(g) * F.lit((hi - lo) / (steps - 1)))
    pred = _decoder(model).transform(model.transform(grid.withColumn("species", F.lit(model.stages[0].labels[0]))))
    return pred.select("gx", "gy", *feats, F.col("predicted_species").alias("predicted"))


def penguin_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Adaptive boosting of depth-one trees: error clipped to [1/2n, 1 - 1/2n], correct rows'
    weights scaled by e/(1-e) and renormalised, vote weight ln((1-e)/e); test accuracy of the
    weighted vote after each round."""
    train, test = split(clean(spark, data_dir))
    prep = M.fit_pipeline(train, M.feature_stages(FEATURE_NUMERIC, FEATURE_CATEGORICAL, "species"), None)
    tr = cut_lineage(prep.transform(train).select("sample_id", "features", "label_idx"))
    te = cut_lineage(prep.transform(test).select("sample_id", "features", "label_idx"))
    n = tr.count()
    k = len(prep.stages[0].labels)
    tr = cut_lineage(tr.withColumn("w", F.lit(1.0 / n)))
    te_votes = cut_lineage(te.withColumn("votes", F.array(*[F.lit(0.0) for _ in range(k)])))
    out = []
    for r in range(1, rounds + 1):
        stump = DecisionTreeClassifier(featuresCol="features", labelCol="label_idx", weightCol="w", maxDepth=1).fit(tr)
        p = stump.transform(tr).select("sample_id", "features", "label_idx", "w", "prediction")
        err = p.agg(F.sum(F.when(F.col("prediction") != F.col("label_idx"), F.col("w")).otherwise(0.0)) / F.sum("w")).first()[0]
        e = min(max(err, 1.0 / (2 * n)), 1.0 - 1.0 / (2 * n))
        alpha = math.log((1 - e) / e)
        nw = p.withColumn("w", F.when(F.col("prediction") == F.col("label_idx"), F.col("w") * (e / (1 - e))).otherwise(F.col("w")))
        total = nw.agg(F.sum("w")).first()[0]
        tr = cut_lineage(nw.withColumn("w", F.col("w") / F.lit(total)).drop("prediction"))
        tp = stump.transform(te_votes)
        te_votes = cut_lineage(tp.withColumn("votes", F.transform("votes", lambda v, i: v + F.when(
            i == F.col("prediction").cast("int"), F.lit(alpha)).otherwise(F.lit(0.0)))).drop("prediction", "rawPrediction",
                                                                                              "probability"))
        best = F.array_position("votes", F.array_max("votes")) - 1
        acc = te_votes.agg(F.avg((best.cast("double") == F.col("label_idx")).cast("double"))).first()[0] or 0.0
        out.append((r, float(e), alpha, float(acc)))
    return spark.createDataFrame(out, "round int, error double, vote_weight double, test_accuracy double")


CATEGORICAL_FEATURES = ["island", "sex"]


def penguin_categorical_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical naive Bayes on island and sex with add-one smoothing of priors and
    conditionals; trained on sample_id not divisible by 5, predicting the rest (ties to the
    smaller species). Unseen values get count 0 + 1."""
    c = clean(spark, data_dir)
    train, test = c.where(F.col("sample_id") % 5 != 0), c.where(F.col("sample_id") % 5 == 0)
    long = train.select("species", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                                      for f in CATEGORICAL_FEATURES])))
    n_c = train.groupBy("species").agg(F.count(F.lit(1)).alias("n_c"))
    n, k = train.count(), n_c.count()
    n_v = long.groupBy("feature").agg(F.count_distinct("value").alias("n_v"))
    cond = long.groupBy("feature", "value", "species").agg(F.count(F.lit(1)).alias("n_cv"))
    # the class list (species, prior, count) is model-sized and expanded beside every test row
    classes = [(r["species"], math.log((r["n_c"] + 1) / (n + k)), r["n_c"]) for r in n_c.collect()]
    per_class = F.array(*[F.struct(F.lit(sp).alias("species"), F.lit(pr).alias("prior"), F.lit(nc).alias("n_c"))
                          for sp, pr, nc in classes])
    rows = test.select("sample_id", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                                       for f in CATEGORICAL_FEATURES])))
    grid = rows.select("*", F.inline(per_class))
    scored = (grid.join(n_v, "feature").join(cond, ["feature", "value", "species"], "left")
              .groupBy("sample_id", "species", "prior")
              .agg(F.sum(F.log((F.coalesce("n_cv", F.lit(0)) + 1) / (F.col("n_c") + F.col("n_v")))).alias("ll")))
    best = scored.groupBy("sample_id").agg(first_by("species", -(F.col("prior") + F.col("ll")), F.col("species")).alias("predicted"))
    return test.select("sample_id", "species").join(best, "sample_id")


_CLEAN_SQL = """(SELECT sample_id, species, island, sex,
  TRY_CAST(trim(culmen_length_mm) AS DOUBLE) AS culmen_length_mm, TRY_CAST(trim(culmen_depth_mm) AS DOUBLE) AS culmen_depth_mm,
  TRY_CAST(trim(flipper_length_mm) AS DOUBLE) AS flipper_length_mm, TRY_CAST(trim(body_mass_g) AS DOUBLE) AS body_mass_g
  FROM penguin_samples
  WHERE sample_id IS NOT NULL
    AND coalesce(species NOT IN ('', 'NA', 'null'), false) AND coalesce(island NOT IN ('', 'NA', 'null'), false)
    AND coalesce(sex NOT IN ('', 'NA', 'null'), false)
    AND coalesce(culmen_length_mm NOT IN ('', 'NA', 'null'), false) AND coalesce(culmen_depth_mm NOT IN ('', 'NA', 'null'), false)
    AND coalesce(flipper_length_mm NOT IN ('', 'NA', 'null'), false) AND coalesce(body_mass_g NOT IN ('', 'NA', 'null'), false)
    AND TRY_CAST(trim(culmen_length_mm) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(culmen_depth_mm) AS DOUBLE) IS NOT NULL
    AND TRY_CAST(trim(flipper_length_mm) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(body_mass_g) AS DOUBLE) IS NOT NULL
    AND NOT isnan(TRY_CAST(trim(culmen_length_mm) AS DOUBLE)) AND NOT isnan(TRY_CAST(trim(culmen_depth_mm) AS DOUBLE))
    AND NOT isnan(TRY_CAST(trim(flipper_length_mm) AS DOUBLE)) AND NOT isnan(TRY_CAST(trim(body_mass_g) AS DOUBLE)))"""

PENGUIN_CLEAN_PROFILE_SQL = f"""
SELECT r.species, count(*) AS raw, coalesce(max(c.n), 0) AS clean
FROM penguin_samples r LEFT JOIN (SELECT species, count(*) AS n FROM {_CLEAN_SQL} GROUP BY species) c USING (species)
GROUP BY r.species
"""

PENGUIN_STANDARDIZE_SQL = f"""
WITH c AS {_CLEAN_SQL},
s AS (SELECT avg(culmen_length_mm) a1, stddev_samp(culmen_length_mm) s1, avg(culmen_depth_mm) a2, stddev_samp(culmen_depth_mm) s2,
      avg(flipper_length_mm) a3, stddev_samp(flipper_length_mm) s3, avg(body_mass_g) a4, stddev_samp(body_mass_g) s4 FROM c)
SELECT sample_id, (culmen_length_mm - a1) / s1 AS z_culmen_length_mm, (culmen_depth_mm - a2) / s2 AS z_culmen_depth_mm,
  (flipper_length_mm - a3) / s3 AS z_flipper_length_mm, (body_mass_g - a4) / s4 AS z_body_mass_g,
  (body_mass_g - a4) / s4 * s4 + a4 AS restored_body_mass_g
FROM c, s
"""

PENGUIN_INFORMATION_GAIN_SQL = f"""
WITH c AS {_CLEAN_SQL}, n AS (SELECT count(*) AS n FROM c),
h AS (SELECT -sum(k / n * log2(k / n)) AS h FROM (SELECT count(*) AS k FROM c GROUP BY species), n),
l AS (SELECT 'island' AS feature, island AS v, species FROM c UNION ALL SELECT 'sex', sex, species FROM c),
cell AS (SELECT feature, v, species, count(*) AS k FROM l GROUP BY ALL),
hv AS (SELECT feature, v, sum(k) AS nv, -sum(k / tot * log2(k / tot)) AS hc
       FROM (SELECT *, sum(k) OVER (PARTITION BY feature, v) AS tot FROM cell) GROUP BY feature, v)
SELECT feature, count(*) AS values, max(h.h) - sum(nv / n.n * hc) AS gain FROM hv, h, n GROUP BY feature
"""
