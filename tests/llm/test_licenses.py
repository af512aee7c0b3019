"""Tests for license span detection against a brute-force scan of every word position."""

import random
import re

import pytest

from tests.llm.support import create_documents_df, generate_random_text, read_rows
from tillhouse.llm.license_templates import NOTICES, LicenseTemplate
from tillhouse.llm.licenses import find_license_spans
from tillhouse.llm.queries import license_report

BASE_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")


def brute_force_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = sorted(start for start, _ in matches) or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), starts[0], starts[-1], labels


def assert_report_matches(spark, data_dir):
    report = sorted(license_report(spark, data_dir).collect())
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    assert [row[:6] for row in report] == sorted(
        brute_force_license_scan(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_report_matches_brute_force(spark, sample_dir):
    assert_report_matches(spark, sample_dir)


def test_edge_cases_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        "MIT",
        "mit license MIT-LICENSE, mit_license; Apache\nLicense",
        "submit license, mit licensed, MİT license, mit\u00a0license, general license public",
        f"{generate_random_text(random.Random(0), 100_000)} GNU General Public License 😀",
        "mit license " * 3000,
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_report_matches(spark, str(tmp_path))


def test_notice_with_insertions_and_deletions_matches_as_single_span(spark):
    words = MIT_NOTICE.split()
    edited_words = [
        *words[:12],
        "kindly",
        "so",
        *words[12:25],
        *words[28:38],
        "also",
        *words[38:],
    ]
    rows = [
        (1, "one two three " + " ".join(edited_words)),
        (2, f"{MIT_NOTICE} {MIT_NOTICE}"),
        (3, " ".join(words[:15])),
        (4, " ".join(words[34:] + words[17:34] + words[:17])),
        (None, MIT_NOTICE),
    ]
    docs_df = create_documents_df(spark, rows)
    spans = sorted(find_license_spans(docs_df).drop("template_no").collect())
    num_words = brute_force_license_scan(0, MIT_NOTICE)[1]
    assert spans == [
        (1, "mit", 3, 3 + num_words, (num_words - 3) / num_words),
        (2, "mit", 0, num_words, 1),
        (2, "mit", num_words, 2 * num_words, 1),
    ]
    assert find_license_spans(docs_df, max_drift=0).filter("doc_id = 1").isEmpty()


def test_empty_input_returns_no_spans(spark):
    assert find_license_spans(create_documents_df(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="need a word"):
        find_license_spans(
            create_documents_df(spark, []), [LicenseTemplate("none", "...")]
        )
