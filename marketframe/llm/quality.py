"""Learn from labelled documents which texts are worth training on. Scoring runs no Python."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import broadcast_if_small, let
from marketframe.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from marketframe.llm.stop_words import STOP_WORDS


def compute_text_statistics(text: Column) -> Column:
    """A struct of numbers that describe a whole text. A null text counts as empty; no number is null."""
    text = F.coalesce(text, F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def describe(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def count(pattern: str) -> Column:
            return F.length(parts["marks"]) - F.length(
                F.regexp_replace(parts["marks"], pattern, "")
            )

        stop_words = F.filter(words, lambda word: word.isin(sorted(STOP_WORDS)))
        statistics = {
            "words": F.size(words),
            "characters_per_word": share(parts["characters"], F.size(words)),
            "words_per_line": share(F.size(words), F.size(lines)),
            # In logarithms, because the plain share of distinct words falls as a good text gets longer.
            "vocabulary": F.log1p(F.size(F.array_distinct(words)))
            / F.log1p(F.greatest(F.size(words), F.lit(1))),
            "distinct_line_share": share(
                F.size(F.array_distinct(lines)), F.size(lines)
            ),
            "stop_word_share": share(F.size(stop_words), F.size(words)),
            "upper_case_share": share(count(r"\p{Lu}+"), parts["characters"]),
            "digit_share": share(count(r"\p{N}+"), parts["characters"]),
            "symbols_per_word": share(
                count(r"""[^\p{L}\p{M}\p{N}.,;:?'"()-]+"""), F.size(words)
            ),
            "periods_per_word": share(count(r"\.+"), F.size(words)),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    parts = F.struct(
        F.array_remove(F.split(F.lower(text), r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Without lower-case letters and spaces, little is left for the character counts to go through.
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
        F.length(text).alias("characters"),
    )
    return let(parts, describe)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 42
) -> RuleEnsemble:
    """Learn `labels.quality` from the statistics of the texts with the same `doc_id`.

    The model is fitted in memory on at most `max_examples` labelled documents, chosen by a hash of
    their id. Labels other than 0 and 1, and labels without an id or a document, are ignored. If a
    document has both labels, 0 counts. Repeated rows count once. Without any example every text
    scores 0.5. The model does not depend on row order or partitioning.
    """
    lottery = F.xxhash64(F.lit(seed), "doc_id")
    chosen = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(lottery)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(chosen, max_examples), "doc_id")
        .select(
            "doc_id",
            "quality",
            compute_text_statistics(F.col("text")).alias("statistics"),
        )
        .distinct()
        .orderBy(lottery, "statistics")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    columns = {
        name: np.asarray(examples[name], float) for name in examples.column_names
    }
    quality = columns.pop("quality")
    return fit_rule_ensemble(columns, quality, seed=seed)


def quality_score(text: Column, model: RuleEnsemble) -> Column:
    """The probability that a text is good. It reads the whole text, and a null text as empty."""
    return let(compute_text_statistics(text), model.probability)


def keep_good_documents(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """The rows of `docs` that score `min_score` or more, with all their columns unchanged.

    Each row is judged by its text alone, so null ids and repeated rows need no care, and an empty
    table stays empty.
    """
    return docs.filter(quality_score(F.col("text"), model) >= min_score)
