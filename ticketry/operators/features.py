"""Sparse text features as long tables: (ids..., field, term, count) -> vocabulary -> TF-IDF.

Tokens are lower-cased runs of two or more Unicode letters, digits or underscores; terms are the
tokens and neighbouring-token bigrams. A field's value for a term is (1 + ln count) * idf,
L2-normalized over the field's known terms, with idf = 1 + ln((1 + n) / (1 + df)).

Vocabularies keep the terms with the highest total count (ties by term). The cap is applied per
(group, field) without sorting every term: a histogram of term counts finds the count threshold
first, so only terms at or above it are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import with_term_counts, without_boilerplate
from ticketry.session import materialize

#: Dictionary entries that stand for all senders and context values without an entry of their own.
OTHER_SENDER, UNKNOWN_CONTEXT = "__other__", "__unknown__"
CODED_FIELDS = ("sender", "service", "category")


def _join_on(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys``; with no keys, attach a one-row table to every row."""
    if keys:
        return df.join(small, list(keys))
    return df.withColumn("__one", F.lit(1)).join(small.withColumn("__one", F.lit(1)), "__one").drop("__one")


def field_columns(org_address: str = config.ORG_ADDRESS) -> dict[str, Column]:
    """Texts with the words of the model fields: the sender as given, subject and symptom without boilerplate."""
    return {
        "sender": F.coalesce(F.col("sender"), F.lit("")),
        "subject": without_boilerplate(F.col("subject"), org_address),
        "symptom": without_boilerplate(F.col("symptom"), org_address),
    }


def term_counts(df: DataFrame, text: Column, id_cols: Sequence[str] = ("row_id",)) -> DataFrame:
    """(ids..., term, count) for every term of a text column; rows without tokens give nothing."""
    out = with_term_counts(df.select(*id_cols, text.alias("__text")), F.col("__text"), "__tc")
    exploded = out.select(*id_cols, F.explode_outer("__tc").alias("__t")).where(F.col("__t").isNotNull())
    return exploded.select(*id_cols, "__t.term", "__t.count")


def field_term_counts(df: DataFrame, fields: Mapping[str, Column],
                      id_cols: Sequence[str] = ("row_id",)) -> DataFrame:
    """(ids..., field, term, count) over several text fields in one pass (no shuffle)."""
    items = [F.struct(F.lit(name).alias("field"), col.alias("text")) for name, col in fields.items()]
    stacked = df.select(*id_cols, F.explode(F.array(*items)).alias("__f")).select(*id_cols, "__f.field", "__f.text")
    out = with_term_counts(stacked, F.col("text"), "__tc")
    exploded = out.select(*id_cols, "field", F.explode_outer("__tc").alias("__t")).where(F.col("__t").isNotNull())
    return exploded.select(*id_cols, "field", "__t.term", "__t.count")


def fit_vocabulary(counts: DataFrame, rows: DataFrame, caps: Mapping[str, int] | int,
                   groups: Sequence[str] = (), min_df: int | Column = 1, id_col: str = "row_id") -> DataFrame:
    """Vocabulary per (groups, field): term, term_index, term_count, doc_freq, idf.

    ``counts`` are the training term counts (ids..., field, term, count); ``rows`` are the
    training rows (groups..., id), so n counts rows without any term too. ``caps`` is one cap
    or a cap per field; ``min_df`` may be a column over the groups' row count ``__n``.
    """
    # Stored, so that terms are counted once.
    stats = materialize(counts.groupBy(*groups, "field", "term").agg(
        F.sum("count").alias("term_count"), F.count(F.lit(1)).alias("doc_freq")), counts.sparkSession, "term-statistics")
    return choose_vocabulary(stats, rows, caps, groups, min_df)


def choose_vocabulary(stats: DataFrame, rows: DataFrame, caps: Mapping[str, int] | int,
                      groups: Sequence[str] = (), min_df: int | Column = 1) -> DataFrame:
    """``fit_vocabulary`` from the terms' totals: (groups..., field, term, term_count, doc_freq)."""
    g, spark = list(groups), stats.sparkSession
    # Small tables are stored: they are then known to be small and need no shuffle of all terms.
    n_rows = materialize(rows.groupBy(*g).agg(F.count(F.lit(1)).alias("__n")), spark, "group-sizes")
    stats = _join_on(stats, n_rows, g)
    stats = stats.where(F.col("doc_freq") >= min_df)
    if isinstance(caps, int):
        cap = F.lit(caps)
    else:
        cap = F.lit(None).cast("int")
        for name, c in caps.items():
            cap = F.when(F.col("field") == name, F.lit(c)).otherwise(cap)
    stats = stats.withColumn("__cap", cap)
    # Count threshold: the largest count c with at least cap terms at or above it.
    hist = stats.groupBy(*g, "field", "__cap", "term_count").agg(F.count(F.lit(1)).alias("__terms"))
    wh = Window.partitionBy(*g, "field").orderBy(F.desc("term_count")).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("__at_or_above", F.sum("__terms").over(wh))
    threshold = hist.groupBy(*g, "field").agg(
        F.coalesce(F.max(F.when(F.col("__at_or_above") >= F.col("__cap"), F.col("term_count"))),
                   F.lit(0)).alias("__min_count"))
    candidates = stats.join(materialize(threshold, spark, "term-thresholds"), [*g, "field"]).where(F.col("term_count") >= F.col("__min_count"))
    wr = Window.partitionBy(*g, "field").orderBy(F.desc("term_count"), F.asc("term"))
    kept = candidates.withColumn("__rank", F.row_number().over(wr)).where(F.col("__rank") <= F.col("__cap"))
    wi = Window.partitionBy(*g, "field").orderBy("term")
    return kept.select(
        *g, "field", "term",
        (F.row_number().over(wi) - 1).cast("int").alias("term_index"),
        F.col("term_count").cast("long").alias("term_count"),
        F.col("doc_freq").cast("long").alias("doc_freq"),
        (F.lit(1.0) + F.log((F.col("__n") + 1.0) / (F.col("doc_freq") + 1.0))).alias("idf"),
    )


def with_field_offsets(vocab: DataFrame, groups: Sequence[str] = (),
                       order: Sequence[str] = config.FIELDS) -> DataFrame:
    """Add ``feature_index``: term_index shifted so that fields follow each other in ``order``."""
    g = list(groups)
    rank = F.lit(len(order))
    for i, name in enumerate(order):
        rank = F.when(F.col("field") == name, F.lit(i)).otherwise(rank)
    sizes = vocab.groupBy(*g, "field").agg(F.count(F.lit(1)).alias("__size")).withColumn("__ord", rank)
    w = Window.partitionBy(*g).orderBy("__ord").rowsBetween(Window.unboundedPreceding, -1) if g else \
        Window.orderBy("__ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(w), F.lit(0))).select(*g, "field", "__offset")
    return vocab.join(offsets, [*g, "field"]).withColumn(
        "feature_index", (F.col("term_index") + F.col("__offset")).cast("int")).drop("__offset")


def tfidf(counts: DataFrame, vocab: DataFrame, groups: Sequence[str] = (),
          id_col: str = "row_id", index_col: str = "term_index") -> DataFrame:
    """(groups..., id, field, term, index, value): L2-normalized sublinear TF-IDF of known terms."""
    g = list(groups)
    joined = counts.join(vocab.select(*g, "field", "term", index_col, "idf"), [*g, "field", "term"])
    raw = (F.lit(1.0) + F.log(F.col("count"))) * F.col("idf")
    w = Window.partitionBy(*g, id_col, "field")
    return joined.withColumn("__raw", raw).select(
        *g, id_col, "field", "term", index_col,
        (F.col("__raw") / F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(w))).alias("value"),
    )


def multi_field_tfidf(rows: DataFrame, is_train: Column, groups: Sequence[str] = (),
                      caps: Mapping[str, int] = config.FIELD_VOCAB_CAPS,
                      org_address: str = config.ORG_ADDRESS, id_col: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """Per-field vocabularies fitted on training rows, applied to all rows.

    Returns (features, vocabulary): features are (groups..., id, field, term, feature_index,
    value) for training and test rows alike; vocabulary carries feature_index too.
    """
    g = list(groups)
    fields = field_columns(org_address)
    marked = rows.withColumn("__train", is_train)
    counts = field_term_counts(marked, fields, [*g, id_col, "__train"])
    train_counts = counts.where("__train")
    train_rows = marked.where("__train").select(*g, id_col)
    vocab = materialize(with_field_offsets(fit_vocabulary(train_counts, train_rows, caps, g), g), rows.sparkSession, "field-vocabulary")
    feats = tfidf(counts.drop("__train"), vocab, g, id_col, index_col="feature_index")
    return feats, vocab


def class_weights(df: DataFrame, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Balanced weights n / (classes * count) per label (within each group)."""
    g = list(groups)
    counts = df.groupBy(*g, label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(1))
    return counts.select(
        *g, F.col(label).alias("label"), "count",
        (F.sum("count").over(w) / (F.count(F.lit(1)).over(w) * F.col("count"))).alias("weight"),
    )


def _codes(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., value, code): each distinct value's 0-based position in code-point order."""
    order = Window.partitionBy(*groups) if groups else Window.partitionBy()
    return values.distinct().withColumn("code", (F.row_number().over(order.orderBy("value")) - 1).cast("int"))


def _with_spare(values: DataFrame, fit_rows: DataFrame, groups: Sequence[str], spare: str) -> DataFrame:
    """``values`` and, in every group, the value that stands for all others."""
    groups_seen = fit_rows.select(*groups).distinct() if groups else fit_rows.sparkSession.range(1).select()
    return values.unionByName(groups_seen.withColumn("value", F.lit(spare)))


def sender_codes(fit_rows: DataFrame, top_n: int = config.TOP_SENDERS, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., value, code) of the ``top_n`` most frequent senders and '__other__'; a null sender counts as ''."""
    g = list(groups)
    counts = fit_rows.groupBy(*g, F.coalesce("sender", F.lit("")).alias("value")).agg(F.count(F.lit(1)).alias("__c"))
    order = (Window.partitionBy(*g) if g else Window.partitionBy()).orderBy(F.desc("__c"), F.asc("value"))
    kept = counts.withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= top_n).select(*g, "value")
    return _codes(_with_spare(kept, fit_rows, g, OTHER_SENDER), g)


def context_codes(fit_rows: DataFrame, column: str, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., value, code) of a column's distinct non-null values and '__unknown__'."""
    g = list(groups)
    values = fit_rows.where(F.col(column).isNotNull()).select(*g, F.col(column).alias("value"))
    return _codes(_with_spare(values, fit_rows, g, UNKNOWN_CONTEXT), g)


def _encoded(rows: DataFrame, value: Column, codes: DataFrame, groups: Sequence[str], spare: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the code of ``value`` or else of ``spare``, and ``<out>_value``, the one of both that was taken."""
    g = list(groups)
    found = rows.withColumn("__value", value).join(codes.select(*g, F.col("value").alias("__value"), F.col("code").alias("__code")), [*g, "__value"], "left")
    found = _join_on(found, codes.where(F.col("value") == spare).select(*g, F.col("code").alias("__spare")), g)
    return found.withColumns({out: F.coalesce("__code", "__spare").cast("int"),
                              f"{out}_value": F.when(F.col("__code").isNotNull(), F.col("__value")).otherwise(F.lit(spare))}).drop("__value", "__code", "__spare")


def encode_top_senders(fit_rows: DataFrame, apply_rows: DataFrame, top_n: int = config.TOP_SENDERS,
                       groups: Sequence[str] = (), id_col: str = "row_id") -> DataFrame:
    """(groups..., id, sender_value, code) for ``apply_rows``, by ``sender_codes`` of ``fit_rows``."""
    g = list(groups)
    found = _encoded(apply_rows.select(*g, id_col, "sender"), F.coalesce("sender", F.lit("")), sender_codes(fit_rows, top_n, g), g, OTHER_SENDER, "code")
    return found.select(*g, id_col, F.col("code_value").alias("sender_value"), "code")


def encode_context(fit_rows: DataFrame, apply_rows: DataFrame, columns: Sequence[str] = ("service", "category"),
                   groups: Sequence[str] = (), id_col: str = "row_id") -> DataFrame:
    """(groups..., id, <column>_code...) for ``apply_rows``, by ``context_codes`` of ``fit_rows``.

    Null and unseen values map to '__unknown__'.
    """
    g = list(groups)
    out = apply_rows.select(*g, id_col, *columns)
    for c in columns:
        out = _encoded(out, F.col(c), context_codes(fit_rows, c, g), g, UNKNOWN_CONTEXT, f"{c}_code")
    return out.select(*g, id_col, *[f"{c}_code" for c in columns])


class CombinedFeatures(NamedTuple):
    """Features per row, the vocabulary size V of each group, and what a stored model needs to make them again.

    ``matrix_rows`` counts the rows of each group's matrix; rows without any value other than 0 count too.
    """
    features: DataFrame
    widths: DataFrame
    vocabulary: DataFrame
    encoders: DataFrame
    matrix_rows: DataFrame


def combined_features(rows: DataFrame, is_train: Column, group: str = "category",
                      cap: int = config.COMBINED_VOCAB_CAP, min_df_rows: int = config.COMBINED_MIN_DF_ROWS,
                      top_senders: int = config.TOP_SENDERS, id_col: str = "row_id") -> CombinedFeatures:
    """Per-group features of the full subcategory models.

    One TF-IDF over ``text`` (cap terms; a term needs 1 document under ``min_df_rows`` training
    rows, else 2), then the sender code at index V, service and category codes at V+1 and V+2.
    Features are (group, id, feature_index, value) without zeros.
    """
    marked = rows.withColumn("__train", is_train)
    train = marked.where("__train")
    counts = term_counts(marked, F.col("text"), [group, id_col, "__train"]).withColumn("field", F.lit("text"))
    train_rows = train.select(group, id_col)
    min_df = F.when(F.col("__n") < min_df_rows, F.lit(1)).otherwise(F.lit(2))
    vocab = materialize(fit_vocabulary(counts.where("__train"), train_rows, cap, [group], min_df=min_df), rows.sparkSession, "combined-vocabulary")
    text_feats = tfidf(counts.drop("__train"), vocab, [group], id_col).select(
        group, id_col, F.col("term_index").alias("feature_index"), "value")
    widths = vocab.groupBy(group).agg(F.count(F.lit(1)).alias("vocab_size"))
    all_groups = rows.select(group).distinct()
    widths = all_groups.join(widths, group, "left").select(
        group, F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"))
    # The group key gets its own name, because the category itself is one of the encoded columns.
    keyed_train = train.withColumn("__group", F.col(group))
    dictionaries = [sender_codes(keyed_train, top_senders, ["__group"]), *[context_codes(keyed_train, c, ["__group"]) for c in CODED_FIELDS[1:]]]
    encoders = reduce(DataFrame.unionByName, [d.withColumn("field", F.lit(name)) for name, d in zip(CODED_FIELDS, dictionaries)])
    encoders = materialize(encoders.withColumnRenamed("__group", group), rows.sparkSession, "combined-encoders")
    codes = marked.select(F.col(group).alias("__group"), id_col, *CODED_FIELDS)
    for name in CODED_FIELDS:
        own = encoders.where(F.col("field") == name).select(F.col(group).alias("__group"), "value", "code")
        value, spare = (F.coalesce(name, F.lit("")), OTHER_SENDER) if name == "sender" else (F.col(name), UNKNOWN_CONTEXT)
        codes = _encoded(codes, value, own, ["__group"], spare, f"{name}_code")
    codes = codes.select(F.col("__group").alias(group), id_col, F.col("sender_code").alias("code"), "service_code", "category_code").join(widths, group)
    code_feats = codes.select(group, id_col, F.explode(F.array(
        F.struct((F.col("vocab_size")).cast("int").alias("feature_index"), F.col("code").cast("double").alias("value")),
        F.struct((F.col("vocab_size") + 1).cast("int").alias("feature_index"),
                 F.col("service_code").cast("double").alias("value")),
        F.struct((F.col("vocab_size") + 2).cast("int").alias("feature_index"),
                 F.col("category_code").cast("double").alias("value")),
    )).alias("__c")).select(group, id_col, "__c.feature_index", "__c.value")
    feats = text_feats.unionByName(code_feats).where(F.col("value") != 0)
    return CombinedFeatures(feats, widths, vocab.select(group, "term", "term_index", "idf"), encoders.select(group, "field", "value", "code"),
                            codes.groupBy(group).agg(F.count_distinct(id_col).alias("matrix_rows")))


def uneven_matrices(rows: DataFrame, made: CombinedFeatures, group: str = "category") -> DataFrame:
    """Groups whose feature matrix has not one row per input row, with both counts."""
    expected = rows.groupBy(group).agg(F.count(F.lit(1)).alias("input_rows"))
    both = expected.join(made.matrix_rows, group, "left").withColumn("matrix_rows", F.coalesce("matrix_rows", F.lit(0)))
    return both.where(F.col("matrix_rows") != F.col("input_rows"))


def feature_checks(rows: DataFrame, is_train: Column, widths: DataFrame, group: str = "category",
                   min_df_rows: int = config.COMBINED_MIN_DF_ROWS) -> DataFrame:
    """Per group: train and test rows, feature width V + 3 and a status (ok, warning, error)."""
    counts = rows.withColumn("__train", is_train).groupBy(group).agg(
        F.count_if("__train").alias("train_rows"), F.count_if(~F.col("__train")).alias("test_rows"))
    width = (F.col("vocab_size") + 3).cast("long")
    status = (
        F.when((F.col("train_rows") >= min_df_rows) & (F.col("feature_width") <= 1000), F.lit("error"))
        .when((F.col("train_rows") < min_df_rows) & (F.col("feature_width") < 50), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return (counts.join(widths, group).withColumn("feature_width", width)
            .withColumn("status", status).select(group, "train_rows", "test_rows", "feature_width", "status"))


def sender_leakage(rows: DataFrame, is_test: Column, target: str = "category", decimals: int = 4) -> DataFrame:
    """How far the sender alone gives the label away, and how many test senders are unseen."""
    marked = rows.withColumn("__test", is_test)
    train = marked.where(~F.col("__test") & F.col("sender").isNotNull())
    test = marked.where("__test")
    per_sender = train.groupBy("sender").agg(F.count_distinct(target).alias("__labels"))
    multi = per_sender.where(F.col("__labels") > 1).select("sender")
    train_stats = per_sender.agg(
        F.count_if(F.col("__labels") == 1).alias("single_label_senders"),
        F.count_if(F.col("__labels") > 1).alias("multi_label_senders"),
    )
    test_senders = test.where(F.col("sender").isNotNull()).select("sender").distinct()
    unseen = test_senders.join(per_sender.select("sender"), "sender", "left_anti")
    unseen_stats = test_senders.withColumn("__one", F.lit(1)).groupBy("__one").agg(F.count(F.lit(1)).alias("__ts")) \
        .join(unseen.withColumn("__one", F.lit(1)).groupBy("__one").agg(F.count(F.lit(1)).alias("unseen_test_senders")),
              "__one", "full").drop("__one")
    row_stats = test.join(multi.withColumn("__multi", F.lit(True)), "sender", "left").agg(
        F.count(F.lit(1)).alias("__test_rows"), F.count_if(F.coalesce("__multi", F.lit(False))).alias("__multi_rows"))
    one = rows.sparkSession.range(1).select(F.lit(1).alias("__one"))
    out = (one.join(train_stats.withColumn("__one", F.lit(1)), "__one", "left")
           .join(unseen_stats.withColumn("__one", F.lit(1)), "__one", "left")
           .join(row_stats.withColumn("__one", F.lit(1)), "__one", "left"))

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.round(F.try_divide(F.col(a).cast("double"), F.col(b)), decimals), F.lit(0.0))

    single = F.coalesce("single_label_senders", F.lit(0)).cast("long")
    multi_n = F.coalesce("multi_label_senders", F.lit(0)).cast("long")
    return out.select(
        single.alias("single_label_senders"),
        multi_n.alias("multi_label_senders"),
        F.coalesce("unseen_test_senders", F.lit(0)).cast("long").alias("unseen_test_senders"),
        ratio("unseen_test_senders", "__ts").alias("unseen_share"),
        ratio("__multi_rows", "__test_rows").alias("multi_label_row_share"),
        (single > (single + multi_n) / 2.0).alias("warning"),
    )
