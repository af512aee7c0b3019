"""Detect license names and notices in documents using n-gram matching and diagonal voting.

Word n-grams are hashed and joined to the templates' n-grams. Each hit votes for its diagonal: its
position in the document minus its position in the template. An exact match puts all its votes on
one diagonal, and each inserted or deleted word shifts the later hits to an adjacent one. Diagonals
are merged around their peaks, and the span is then verified word by word. Only hits are shuffled,
never the full texts.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Word characters are ASCII letters, digits and all non-ASCII characters.
WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
MAX_TEMPLATE_WORDS = 1_000_000

# Folds over a span's hits in document order. A hit counts if its words, not just its hash, match
# the template and it advances in both texts. Only words not covered by an earlier hit are added.
VERIFIED_CHAIN = """
    aggregate(
        array_sort(hits),
        named_struct('first_word', -1, 'end_word', 0, 'template_end', 0, 'matched', 0),
        (chain, hit) -> IF(
            hit.gram = slice(words, hit.template_end - size(hit.gram) + 1, size(hit.gram))
                AND hit.end_word > chain.end_word AND hit.template_end > chain.template_end,
            named_struct(
                'first_word',
                IF(chain.matched = 0, hit.end_word - size(hit.gram), chain.first_word),
                'end_word', hit.end_word,
                'template_end', hit.template_end,
                'matched', chain.matched + least(
                    size(hit.gram),
                    hit.end_word - chain.end_word,
                    hit.template_end - chain.template_end)),
            chain))
"""


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return one row for each document span that matches a license template.

    Each span has ``doc_id``, ``template_no`` (zero-based), ``label``, ``first_word`` and
    ``end_word`` (zero-based, end exclusive), and a ``score``: the matched word count divided by the
    length of the span or the template, whichever is longer. Matching ignores ASCII case and
    punctuation. Diagonals up to ``max_drift`` apart are merged, except for exact-match templates,
    where every occurrence is reported, including overlapping ones. Ties for the peak go to the
    last diagonal.

    Null or empty texts and rows with a null id produce no spans. Duplicate rows count once, hits
    from different texts with the same id are combined, and other columns are ignored. The templates
    are broadcast, so more than a million template words in total raises ``ValueError``.
    """
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not word_counts
        or min(word_counts) == 0
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    ngram_sizes = sorted({min(ngram_size, word_count) for word_count in word_counts})
    templates_df = _create_templates_df(docs.sparkSession, templates)
    template_ngrams = (
        _explode_ngrams(templates_df, ngram_sizes)
        .filter(F.size("gram") == F.least(F.size("words"), F.lit(ngram_size)))
        .withColumn("exact", F.col("min_score") >= 1)
        .selectExpr("gram_hash", "template_no", "end_word AS template_end", "exact")
    )
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    diagonals = (
        _explode_ngrams(
            texts.select("doc_id", _words(F.col("text")).alias("words")), ngram_sizes
        )
        .join(F.broadcast(template_ngrams), "gram_hash")
        .groupBy(
            "doc_id",
            "template_no",
            "exact",
            F.expr("end_word - template_end AS diagonal"),
        )
        .agg(F.collect_set(F.struct("end_word", "template_end", "gram")).alias("hits"))
    )
    chains = (
        _merge_peak_diagonals(diagonals, max_drift)
        .join(F.broadcast(templates_df), "template_no")
        .filter(F.size("hits") * ngram_size >= F.col("min_score") * F.size("words"))
        .withColumn("chain", F.expr(VERIFIED_CHAIN))
    )
    score = F.expr(
        "chain.matched / greatest(size(words), chain.end_word - chain.first_word)"
    )
    return chains.filter(score >= F.col("min_score")).select(
        "doc_id",
        "template_no",
        "label",
        "chain.first_word",
        "chain.end_word",
        score.alias("score"),
    )


def count_words(text: Column) -> Column:
    """Count the words in ``text`` as tokenized for license detection, or return 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        F.struct(
            F.lit(template_no).alias("template_no"),
            F.lit(template.label).alias("label"),
            F.lit(float(template.min_score)).alias("min_score"),
            _words(F.lit(template.text)).alias("words"),
        )
        for template_no, template in enumerate(templates)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _explode_ngrams(rows: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram of each size, with its hash and end position."""
    return (
        rows.withColumn("end_word", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn("gram_size", F.explode(F.lit(list(ngram_sizes))))
        .filter("end_word >= gram_size")
        .withColumn("gram", F.expr("slice(words, end_word - gram_size + 1, gram_size)"))
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _merge_peak_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Keep diagonals with the most votes within ``max_drift`` and merge in their neighbours' hits."""
    drift_window = (
        Window.partitionBy(
            "doc_id", "template_no", F.when(F.col("exact"), F.col("diagonal"))
        )
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    votes = F.struct(F.size("hits").alias("votes"), "diagonal")
    return diagonals.select(
        "doc_id",
        "template_no",
        (votes == F.max(votes).over(drift_window)).alias("is_peak"),
        F.flatten(F.collect_list("hits").over(drift_window)).alias("hits"),
    ).filter("is_peak")
