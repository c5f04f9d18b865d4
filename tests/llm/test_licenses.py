import re

import pytest

from hazeline.llm import queries
from hazeline.llm.corpus import read_table
from hazeline.llm.license_templates import TEMPLATES
from hazeline.llm.licenses import WINDOW, bands_needed, scan_licenses
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_rows,
    random_text,
    sample_folder,
    replace_words,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force(rows):
    shingles_by_license = {
        name: list(map(shingles, texts)) for name, texts in TEMPLATES.items()
    }
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        containment = {
            name: max(
                len(template & doc_shingles) / len(template) for template in templates
            )
            for name, templates in shingles_by_license.items()
        }
        matches = sorted(
            (match for match in containment.items() if match[1] >= 0.8),
            key=lambda m: (-m[1], m[0]),
        )
        yield doc_id, matches[0][0] if matches else None, matches


def outcome(result):
    return sort_null_safe(
        (row.doc_id, row.license, list(map(tuple, row.matches)))
        for row in result.collect()
    )


@pytest.mark.parametrize(("fragment", "rows"), [(1, 1), (5, 1), (5, 3)])
def test_band_count_is_minimal_for_target_false_negative_rate(fragment, rows):
    num_bands = bands_needed(fragment, rows, 1e-4)
    band_miss_probability = 1 - (fragment / WINDOW) ** rows
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )


def test_all_template_alignments_and_edge_cases_match_brute_force(large_data_session):
    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    texts = [
        f"{random_text(1, offset)} {text.upper()} {random_text(2, offset % 3 * 9)}"
        for text in template_texts
        for offset in range(14)
    ]
    mit_grant = " ".join(TEMPLATES["MIT"][-1].split())
    texts += [
        replace_words(mit_grant, range(4, 4 + 5 * num_edits, 5))
        for num_edits in range(7)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, f"{random_text(3, 20_000)} All rights\nreserved. CC BY 4.0"),
    ]
    assert outcome(
        scan_licenses(documents(large_data_session, rows))
    ) == sort_null_safe(brute_force(rows))


def test_scattered_shingles_do_not_match(spark):
    words = random_text(4, 30).split()
    scattered_text = f" {random_text(5, 200)} ".join(
        " ".join(words[start : start + 12]) for start in (0, 9, 18)
    )
    docs_df = documents(spark, [(1, scattered_text), (2, " ".join(words))])
    result = scan_licenses(docs_df, {"Own": [" ".join(words)]}, rows_per_band=2)
    assert outcome(result) == [(1, None, []), (2, "Own", [("Own", 1.0)])]


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"Own": ["too short"]})


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_findings_query_matches_brute_force(spark):
    rows = (
        read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert outcome(queries.license_findings(spark, sample_folder())) == sort_null_safe(
        brute_force(rows)
    )
