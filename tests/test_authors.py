"""Tests for author entity resolution. All names are fictional."""

from collections import defaultdict

from foliomill.operators.authors import resolve_authors
from tests.building import table

NAME_VARIANTS_BY_AUTHOR = {
    "Marsh, Thomas.": [
        "Marsh, Thomas.",
        "Marsh, Thomas.",
        "MARSH, Thomas",
        "Marsh, T. (Thomas)",
        "Marsh, Thomas - Rev",
        "Marsh, Sir Thomas, Bart.",
        "Marsh, T.",
    ],
    "Marsh, Thomas - the Younger": [
        "Marsh, Thomas - the Younger",
        "Marsh, T., the younger.",
    ],
    "Marsh, Mrs Thomas": ["Marsh, Mrs Thomas"],
    "Fenn, John": ["Fenn, John"],
    "Fenn, James": ["Fenn, James"],
    "Fenn, J.": ["Fenn, J.", "Fenn, J.", "FENN, J"],
    "Fenn, John Henry": ["Fenn, John Henry", "Fenn, John H."],
    "Fenn, James H.": ["Fenn, James H."],
    "Fenn, J.H.": ["Fenn, J.H."],
    "Reed, John Henry": ["Reed, John Henry", "Reed, John H.", "Reed, J.H."],
    "D'Or, Émile, 1801-1870": [
        "D'Or, Émile, 1801-1870",
        "D’OR, E\u0301mile",
        "Dor, E.",
    ],
    "Holt, Ann, 1750-1800": ["Holt, Ann, 1750-1800"],
    "Holt, Ann, 1820-1890": ["Holt, Ann, 1820-1890"],
    "Holt, Ann": ["Holt, Ann"],
    "Orsino": ["Orsino", "Orsino", "ORSINO."],
    "???": ["???"],
    "***": ["***"],
}


def test_merges_name_variants_and_keeps_distinct_authors_separate(spark, either_size):
    names = [name for variants in NAME_VARIANTS_BY_AUTHOR.values() for name in variants]
    records = [
        {
            "identifier": str(i),
            "authors": {"creator": [name, "", None], "editor": [name]},
        }
        for i, name in enumerate(names)
    ]
    records += [
        {"identifier": "0", "authors": {"editor": ["Marsh, T."]}},
        {"identifier": "none"},
    ]
    result = resolve_authors(table(spark, "book_catalogue", records)).collect()

    actual_variants = defaultdict(set)
    for row in result:
        actual_variants[row.person_name].add(row.name)
    assert actual_variants == {
        author: set(variants) for author, variants in NAME_VARIANTS_BY_AUTHOR.items()
    }
    assert len({row.person_id for row in result}) == len(NAME_VARIANTS_BY_AUTHOR)
    ambiguous_names = {row.name for row in result if row.is_ambiguous}
    assert ambiguous_names == {"Fenn, J.", "FENN, J", "Fenn, J.H.", "Holt, Ann"}
    assert all(
        row.person_books == len(NAME_VARIANTS_BY_AUTHOR[row.person_name])
        for row in result
    )
