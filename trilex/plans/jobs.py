"""Jobs and reports over a folder of tables.

Each function takes a session and a data folder holding the tables listed in
:mod:`trilex.sources.tables` and returns a DataFrame. Jobs that must write
(count tables, quarantine, published models) write to the folder ``out``, replacing
what an earlier run published there, or to a fresh run folder under the session's
checkpoint directory (:func:`trilex.config.run_dir`), and return what they wrote, read back.

"The model" of a saved trigram table means: positive counts summed per
trigram, every statistic derived from those counts, scored and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilex.config import run_dir
from trilex.functions.order import continuation_keys, with_sort_keys, word_sort_key, words_keys
from trilex.operators import checks, counts, prediction, ranking, records, scoring, sketches, statistics, usage
from trilex.plans import model, retraining
from trilex.plans.staging import stage
from trilex.sinks import text as sinks
from trilex.sources import corpus, saved
from trilex.sources.prose import text_records
from trilex.sources.tables import read_table

WORDS = counts.WORDS
PERIODS = [(1520, 1699), (1600, 1799), (1700, 1899), (1800, 2008), (1900, 2008)]
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


# ---------------------------------------------------------------- inputs


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_ngram_table(spark, f"{data_dir.rstrip('/')}/ngram_lines.parquet")


def _saved_trigram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_trigrams")


def _unigram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.unigram_part_lines(read_table(spark, data_dir, "saved_unigrams"))


def _typed_partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial score lines as (score_dir, w1, w2, w3, score)."""
    lines = read_table(spark, data_dir, "partial_scores")
    return saved.parse_score_lines(lines, keep=("score_dir",))


def _corpus_trigrams(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The corpus trigram counts, staged once for a job that reads them often."""
    return stage(model.corpus_trigrams(_corpus(spark, data_dir)), f"{run_dir(spark, name)}/trigrams")


def _saved_trigrams(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stage(
        model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir)),
        f"{run_dir(spark, name)}/trigrams",
    )


def _saved_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scoring.score_trigrams(_saved_trigrams(spark, data_dir, name))


def _saved_top(spark: SparkSession, data_dir: str, name: str, k: int) -> DataFrame:
    top = ranking.top_continuations(_saved_scores(spark, data_dir, name), k)
    return stage(top, f"{run_dir(spark, name)}/top{k}")


# ---------------------------------------------------------------- sources


def read_ngram_sequencefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored corpus record's text line, as stored, key dropped."""
    return corpus.corpus_lines(_corpus(spark, data_dir))


def read_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a saved trigram count table, one per line."""
    return saved.parse_trigram_lines(_saved_trigram_lines(spark, data_dir))


def read_unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the unigram table's current part files, total row left out."""
    return saved.unigram_counts_from_lines(_unigram_lines(spark, data_dir))


def read_unigram_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus total c0 held under the word '*' of the unigram table."""
    return saved.unigram_total_from_lines(_unigram_lines(spark, data_dir))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both partial score tables in one scan, one typed row per line."""
    return saved.parse_score_lines(read_table(spark, data_dir, "partial_scores"))


# ---------------------------------------------------------------- corpus records


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus record key."""
    return records.dedupe_records(_corpus(spark, data_dir)).select("record_no", "line")


def ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed record per usable stored line (copies included)."""
    return records.ngram_records(_corpus(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the corpus: stage the counts of usable records and the rejects."""
    out = run_dir(spark, "quarantine")
    _, rejects = model.count_and_quarantine(_corpus(spark, data_dir), f"{out}/stage")
    return rejects


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct records per validation outcome (ok or a reason)."""
    classified = records.classify_lines(_corpus(spark, data_dir)).select("record_no", "reason")
    once = records.dedupe_records(classified)
    return once.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("records"))


# ---------------------------------------------------------------- counts of the corpus


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.usable_records(_corpus(spark, data_dir))


def count_trigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram counts of the corpus, saved as text, with the rejects set aside."""
    out = run_dir(spark, "count_trigrams")
    trigrams, _ = model.count_and_quarantine(_corpus(spark, data_dir), f"{out}/stage")
    sinks.write_gram_table(trigrams, f"{out}/trigrams", "n3")
    return trigrams


def total_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """c0 = 3 * the summed counts of the corpus."""
    return records.usable_counts(_corpus(spark, data_dir)).agg((F.sum("n") * 3).cast("long").alias("c0"))


def prefix_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """c2 of every leading pair of the corpus."""
    return _usable(spark, data_dir).groupBy("w1", "w2").agg(F.sum("n").cast("long").alias("c2"))


def suffix_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """n2 of every trailing pair of the corpus."""
    return _usable(spark, data_dir).groupBy("w2", "w3").agg(F.sum("n").cast("long").alias("n2"))


def with_prefix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus trigrams with n3 and their leading-pair total c2."""
    trigrams = _corpus_trigrams(spark, data_dir, "with_prefix_count")
    return statistics.with_prefix_count(trigrams).select(*WORDS, "n3", "c2")


def with_suffix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus trigrams with n3 and their trailing-pair total n2."""
    trigrams = _corpus_trigrams(spark, data_dir, "with_suffix_count")
    return statistics.with_suffix_count(trigrams).select(*WORDS, "n3", "n2")


def trigram_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six counts the score blends, per corpus trigram."""
    return statistics.trigram_statistics(_corpus_trigrams(spark, data_dir, "trigram_statistics"))


def score_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated score of every corpus trigram, unranked."""
    return scoring.score_trigrams(_corpus_trigrams(spark, data_dir, "score_trigrams"))


def year_range_trigram_counts(spark: SparkSession, data_dir: str, first: int = 1900, last: int = 2008) -> DataFrame:
    """Trigram counts over records whose year lies in [first, last]."""
    kept = _usable(spark, data_dir).where(F.col("year").between(first, last))
    return counts.trigram_counts(kept)


def trigram_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, summed counts and distinct trigrams per decade (null: no year)."""
    usable = _usable(spark, data_dir).withColumn("decade", records.decade())
    per_trigram = usable.groupBy("decade", *WORDS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("total_count")
    )
    return per_trigram.groupBy("decade").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("total_count").cast("long").alias("total_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_trigrams"),
    )


def corpus_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the corpus spreads over decades and first words, with all subtotals."""
    return usage.usage_report(_usable(spark, data_dir).withColumn("decade", records.decade()))


def period_phrase_usage(spark: SparkSession, data_dir: str, periods: list[tuple[int, int]] = PERIODS) -> DataFrame:
    """How often each phrase was used in historical periods, and how typical it is of each."""
    return usage.period_usage(records.dated_records(_corpus(spark, data_dir)), periods)


def rising_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 phrases whose use rose most in each year, ten years against the ten before."""
    return usage.rising(records.dated_records(_corpus(spark, data_dir)))


def vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words, trigrams and contexts, c0 and words seen once."""
    trigrams = _corpus_trigrams(spark, data_dir, "vocabulary_profile")
    words = counts.unigram_counts(trigrams).agg(
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
        F.count_if(F.col("n") == 1).cast("long").alias("single_words"),
    )
    tri = trigrams.agg(
        F.count(F.lit(1)).cast("long").alias("distinct_trigrams"),
        (F.sum("n3") * 3).cast("long").alias("c0"),
    )
    contexts = counts.prefix_pair_counts(trigrams).agg(F.count(F.lit(1)).cast("long").alias("distinct_contexts"))
    # three one-row aggregates side by side
    one = words.crossJoin(F.broadcast(tri)).crossJoin(F.broadcast(contexts))
    return one.select("distinct_words", "distinct_trigrams", "distinct_contexts", "c0", "single_words")


def hot_contexts_top100(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k contexts with the largest totals, ties in word order."""
    pairs = _usable(spark, data_dir).groupBy("w1", "w2").agg(F.sum("n").cast("long").alias("c2"))
    keyed, order, _ = with_sort_keys(pairs, [(F.col("c2"), False), *words_keys("w1", "w2")])
    top = keyed.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "w1", "w2", "c2")
    return ranked


# ---------------------------------------------------------------- saved counts


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word position of every saved trigram, with the trigram's count."""
    return counts.explode_words(model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir)))


def sort_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigram counts in word order with their position."""
    trigrams = model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir))
    return ranking.sort_grams(trigrams).select("position", *WORDS, "n3")


def count_unigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals and the corpus total of a saved trigram table, saved as text."""
    trigrams = _saved_trigrams(spark, data_dir, "count_unigrams")
    unigrams = counts.unigram_counts(trigrams)
    total = counts.total_word_count(trigrams)
    sinks.write_gram_table(unigrams, f"{run_dir(spark, 'unigrams')}/unigrams", "n", total=total)
    return unigrams.select("word", F.lit(False).alias("is_total"), "n").unionByName(
        total.select(F.lit(None).cast("string").alias("word"), F.lit(True).alias("is_total"), F.col("c0").alias("n"))
    )


def top_words_by_frequency(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The k most frequent words of a saved trigram table, with their share."""
    trigrams = _saved_trigrams(spark, data_dir, "top_words")
    unigrams = counts.unigram_counts(trigrams)
    keyed, order, _ = with_sort_keys(unigrams, [(F.col("n"), False), *words_keys("word")])
    top = keyed.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n")
    ranked = ranked.crossJoin(F.broadcast(counts.total_word_count(trigrams)))
    return ranked.select("rank", "word", "n", (F.col("n") / F.col("c0")).alias("share"))


def unigram_table_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved unigram table with totals recomputed from saved trigrams."""
    trigrams = _saved_trigrams(spark, data_dir, "unigram_check")
    lines = _unigram_lines(spark, data_dir)
    return checks.unigram_table_check(
        saved.unigram_counts_from_lines(lines),
        saved.unigram_total_from_lines(lines),
        counts.unigram_counts(trigrams),
        counts.total_word_count(trigrams),
    )


def with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigrams with n3, n2 and the interpolation weights k3, k2."""
    trigrams = _saved_trigrams(spark, data_dir, "with_weights")
    return scoring.with_weights(statistics.with_suffix_count(trigrams)).select(*WORDS, "n3", "n2", "k3", "k2")


def with_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigrams with the saved unigram counts of w2 and w3."""
    trigrams = model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir))
    unigrams = saved.unigram_counts_from_lines(_unigram_lines(spark, data_dir))
    return statistics.with_word_counts(trigrams, unigrams).select(*WORDS, "n3", "c1", "n1")


def with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigrams with the saved corpus total on every row."""
    trigrams = model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir))
    return statistics.with_total(trigrams, saved.unigram_total_from_lines(_unigram_lines(spark, data_dir)))


def write_gram_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the summed saved counts as text and return the lines read back."""
    trigrams = model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir))
    path = f"{out or run_dir(spark, 'gram_table')}/trigrams"
    sinks.write_gram_table(trigrams, path, "n3")
    return saved.text_lines(spark, path)


def _updated_counts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The saved counts, then the corpus as one more batch, in the versioned count table ``table``."""
    base = model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir))
    model.apply_count_batch(spark, table, base, "saved_trigrams")
    batch = model.corpus_trigrams(_corpus(spark, data_dir))
    return model.apply_count_batch(spark, table, batch, "ngram_lines")


def incremental_count_update(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the corpus as one batch into the saved count table; called again on the same folder, it adds nothing."""
    return _updated_counts(spark, data_dir, f"{out or run_dir(spark, 'count_table')}/trigram_counts")


# ---------------------------------------------------------------- partial scores


def _write_scores(spark: SparkSession, scores: DataFrame, name: str) -> DataFrame:
    """Write a score table as text in a new run folder and read it back."""
    path = f"{run_dir(spark, name)}/scores"
    sinks.write_gram_table(scores, path, "score")
    return saved.read_scores(spark, path)


def trigram_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trigram term of every saved trigram, saved as text."""
    trigrams = _saved_trigrams(spark, data_dir, "trigram_term")
    written = _write_scores(spark, scoring.trigram_term(trigrams), "trigram_term")
    return written.withColumnRenamed("score", "term")


def lower_order_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower-order term of every saved trigram, using the saved unigram table."""
    trigrams = _saved_trigrams(spark, data_dir, "lower_order_term")
    lines = _unigram_lines(spark, data_dir)
    unigrams = saved.unigram_counts_from_lines(lines)
    total = saved.unigram_total_from_lines(lines)
    written = _write_scores(spark, scoring.lower_order_term(trigrams, unigrams, total), "lower_order_term")
    return written.withColumnRenamed("score", "term")


def merge_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both partial score tables summed per trigram, saved as text."""
    return _write_scores(spark, scoring.merge_partial_scores(read_scores(spark, data_dir)), "merge_scores")


def partial_scores_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigrams whose partial score lines are missing, repeated or NaN."""
    return checks.partial_scores_check(_typed_partial_scores(spark, data_dir))


def sort_scores_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rank the trigram-term score table and publish it in global order."""
    lines = read_table(spark, data_dir, "partial_scores").where(F.col("score_dir") == "trigram_term")
    scores = saved.parse_score_lines(lines)
    return model.rank_and_publish(scores, f"{out or run_dir(spark, 'sort_scores')}/model")


# ---------------------------------------------------------------- models


def build_next_word_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Corpus to published model: quarantine, staged counts, scores, ranks."""
    ranked, _ = model.build_model(_corpus(spark, data_dir), out or run_dir(spark, "model"))
    return ranked


def rebuild_model_from_saved_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The published model rebuilt from the saved trigram count table."""
    return model.rebuild_model(_saved_trigram_lines(spark, data_dir), out or run_dir(spark, "rebuild"))


def write_ranked_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the saved-count model and return its written lines with their place in the part files."""
    out = out or run_dir(spark, "ranked_model")
    model.rebuild_model(_saved_trigram_lines(spark, data_dir), out)
    written = sinks.lines_with_positions(spark, f"{out}/model")
    return saved.parse_score_lines(written, keep=("position",))


def collapse_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-count model with one continuation per context and score."""
    scores = ranking.collapse_ties(_saved_scores(spark, data_dir, "collapse_ties"))
    return ranking.rank_continuations(scores)


def min_count_pruned_model(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """The model of the saved trigrams seen at least ``min_count`` times."""
    trigrams = _saved_trigrams(spark, data_dir, "pruned").where(F.col("n3") >= min_count)
    return ranking.rank_continuations(scoring.score_trigrams(trigrams))


def per_decade_ranked_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent ranked model per decade of the corpus."""
    by = ("decade",)
    trigrams = stage(
        model.corpus_trigrams(_corpus(spark, data_dir), by), f"{run_dir(spark, 'per_decade')}/trigrams"
    )
    ranked = ranking.ranked_model(trigrams, by)
    return ranked.select("decade", *WORDS, "score", "rank")


def top_k_continuations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best continuations of every context of the saved-count model."""
    top = ranking.top_continuations(_saved_scores(spark, data_dir, "top_k"), k)
    return top.select(*WORDS, F.col("rank").cast("int"), "score")


def context_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context: continuations, total, score mass and the best word."""
    scored = scoring.scored_statistics(_saved_trigrams(spark, data_dir, "fanout"))
    best_key = F.struct(F.isnan("score"), -F.col("score"), word_sort_key("w3"))
    per = scored.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("long").alias("continuations"),
        F.sum("n3").cast("long").alias("c2"),
        F.sum("score").alias("score_sum"),
        F.min_by(F.struct("w3", "score"), best_key).alias("_best"),
    )
    return per.select(
        "w1", "w2", "continuations", "c2", "score_sum",
        F.col("_best.w3").alias("best_word"), F.col("_best.score").alias("best_score"),
    )


def context_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the saved-count model is per context.

    Per (w1, w2): continuations, score_sum, and the entropy (natural log) of
    the context's scores normalized to sum to one; 0 means one continuation
    holds all the mass. One grouped sum, so a hot context is reduced map-side.
    """
    scores = _saved_scores(spark, data_dir, "entropy")
    per = scores.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("long").alias("continuations"),
        F.sum("score").alias("score_sum"),
        F.sum(F.col("score") * F.log("score")).alias("_s_log_s"),
    )
    # with p = s / S: -sum(p ln p) = ln S - sum(s ln s) / S
    entropy = F.log("score_sum") - F.col("_s_log_s") / F.col("score_sum")
    return per.select("w1", "w2", "continuations", "score_sum", entropy.alias("entropy"))


def compare_best_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best continuation per context in the corpus model and the saved-count model."""
    a = ranking.best_continuations(scoring.score_trigrams(_corpus_trigrams(spark, data_dir, "compare_a")))
    b = ranking.best_continuations(_saved_scores(spark, data_dir, "compare_b"))
    joined = a.select("w1", "w2", F.col("w3").alias("best_a")).join(
        b.select("w1", "w2", F.col("w3").alias("best_b")), ["w1", "w2"], "full_outer"
    )
    same = F.coalesce(F.col("best_a") == F.col("best_b"), F.lit(False))
    return joined.select("w1", "w2", "best_a", "best_b", same.alias("same"))


# ---------------------------------------------------------------- prose corpora


def _document_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    trigrams = counts.trigram_counts(text_records(read_table(spark, data_dir, "documents")))
    return stage(trigrams, f"{run_dir(spark, 'documents')}/trigrams")


def documents_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the trigrams of the prose documents."""
    return scoring.score_trigrams(_document_trigrams(spark, data_dir))


def documents_ranked_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked next-word model of the prose documents."""
    return ranking.ranked_model(_document_trigrams(spark, data_dir))


def conversations_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram counts of all chat turns, each turn a separate text."""
    return counts.trigram_counts(text_records(read_table(spark, data_dir, "conversations")))


# ---------------------------------------------------------------- sketches


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words of the corpus (HyperLogLog++)."""
    return sketches.approx_distinct_words(_usable(spark, data_dir))


def approx_hot_contexts(spark: SparkSession, data_dir: str, fraction: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Contexts holding at least ``fraction`` of all counts, from one sketch pass."""
    hot = sketches.heavy_hitters(_usable(spark, data_dir), ["w1", "w2"], "n", fraction, error)
    return hot.select("w1", "w2", F.col("estimate").alias("c2_estimate"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the saved-count model's scores."""
    return sketches.score_quantiles(_saved_scores(spark, data_dir, "quantiles"), QUANTILE_PROBABILITIES)


# ---------------------------------------------------------------- requests


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.request_contexts(read_table(spark, data_dir, "prediction_requests"))


def predict_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request with the model's best next word for its context."""
    best = _saved_top(spark, data_dir, "predict", 1)
    return prediction.predict_next_word(_contexts(spark, data_dir), best)


def predict_top3_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three suggestions per distinct request, best first."""
    top = _saved_top(spark, data_dir, "predict_top3", 3)
    return prediction.predict_top_words(_contexts(spark, data_dir), top)


def next_word_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the suggestions contain the word typed next."""
    top = _saved_top(spark, data_dir, "hit_rate", 3)
    return prediction.hit_rate(prediction.labeled_hits(_contexts(spark, data_dir), top))


def hourly_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 1 per hour of request time."""
    top = _saved_top(spark, data_dir, "hourly_hit_rate", 1)
    return prediction.hourly_hit_rate(prediction.labeled_hits(_contexts(spark, data_dir), top))


def greedy_continuation_chains(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """From each requested context, up to ``steps`` best next words in a chain."""
    return greedy_continuation_chains_with_scores(spark, data_dir, steps).drop("score")


def greedy_continuation_chains_with_scores(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """The same chains with the score of each word, to tell strong chains from weak ones."""
    best = _saved_top(spark, data_dir, "chains", 1)
    seeds = (
        _contexts(spark, data_dir)
        .where(F.col("w1").isNotNull())
        .select(F.col("w1").alias("seed_w1"), F.col("w2").alias("seed_w2"))
        .distinct()
    )
    return prediction.greedy_chains(seeds, best, steps)


def predict_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """A word for every request: the model's best, or the best by its bigrams and words where the context is new."""
    trigrams = _saved_trigrams(spark, data_dir, "backoff")
    best = ranking.best_continuations(scoring.score_trigrams(trigrams))
    contexts = prediction.request_contexts(read_table(spark, data_dir, "prediction_requests"), single_words=True)
    return prediction.predict_with_backoff(contexts, best, trigrams)


def unanswered_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed contexts that the saved-count model can't answer, to decide what the corpus needs."""
    known = _saved_trigrams(spark, data_dir, "unanswered").select("w1", "w2").distinct()
    return prediction.unanswered_contexts(_contexts(spark, data_dir), known)


# ---------------------------------------------------------------- versions of a model


def retrain_with_typed_words(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Add the words that users typed next to the saved counts, once per request, and publish the new model."""
    out = out or run_dir(spark, "retrain")
    table = f"{out}/trigram_counts"
    model.apply_count_batch(spark, table, model.saved_trigram_counts(_saved_trigram_lines(spark, data_dir)), "saved_trigrams")
    trigrams = retraining.learn_typed_words(spark, table, read_table(spark, data_dir, "prediction_requests"))
    return retraining.publish_counts(trigrams, f"{out}/model")


def _versions_top3(spark: SparkSession, data_dir: str, name: str) -> list[DataFrame]:
    """The three best continuations per context before and after the corpus is added to the saved counts."""
    table = f"{run_dir(spark, name)}/counts"
    _updated_counts(spark, data_dir, table)
    versions = [retraining.counts_after(spark, table, batch) for batch in ("saved_trigrams", "ngram_lines")]
    return [ranking.top_continuations(scoring.score_trigrams(v), 3) for v in versions]


def model_hit_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hit rates of the saved-count model (version 1) and of one that also knows the corpus (version 2)."""
    out = run_dir(spark, "drift")
    tables = [read_table(spark, data_dir, name) for name in ("prediction_requests", "later_requests")]
    used = ["request_id", "requested_at", "next_word", "w1", "w2"]
    requests = [stage(prediction.request_contexts(r).select(*used), f"{out}/requests{i}") for i, r in enumerate(tables)]
    rates = []
    for version, top in enumerate(_versions_top3(spark, data_dir, "drift"), 1):
        asked = stage(prediction.asked_only(top, requests), f"{out}/top{version}")
        first, second = [prediction.labeled_hits(r, asked) for r in requests]
        rates.append(retraining.monthly_hit_rate(first.unionByName(second)).select(F.lit(version).alias("model_version"), "*"))
    return rates[0].unionByName(rates[1])


def changed_suggestion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts whose three suggestions change when the corpus is added, so that devices fetch only those."""
    return retraining.changed_lists(*_versions_top3(spark, data_dir, "changed_lists"))


def daily_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retraining every night with the words users typed would have improved the suggestions, day by day."""
    requests = [read_table(spark, data_dir, name) for name in ("prediction_requests", "later_requests")]
    return retraining.daily_backtest(requests, _saved_trigrams(spark, data_dir, "backtest"))
