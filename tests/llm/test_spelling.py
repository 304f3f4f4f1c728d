"""Test spelling variant detection against a brute-force reference. All words are synthetic."""

import itertools
import random

import pytest

from oddsledger.llm import spelling
from oddsledger.session import create_metadata_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    if len(longer) == len(shorter):
        return (
            prefix_len < len(shorter)
            and shorter[prefix_len + 1 :] == longer[prefix_len + 1 :]
        )
    return (
        len(longer) == len(shorter) + 1
        and shorter[prefix_len:] == longer[prefix_len + 1 :]
    )


def reference_spelling_groups(
    counts: dict[str, int], dominance: int = 5
) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda other: (-counts[other], other), default=None
        )
        if (
            most_frequent is not None
            and counts[most_frequent] >= dominance * counts[word]
        ):
            preferred_forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    rows = [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, count in counts.items()
    ]
    return sorted(rows, key=repr)


def make_vocabulary_df(spark, counts: dict[str, int]):
    return create_metadata_df(spark, counts.items(), "word string, n bigint")


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_matches_brute_force_for_any_alphabet_size(spark, symbols):
    rng = random.Random(11)
    words = {"".join(rng.choices("aiqbé漢", k=rng.randint(0, 5))) for _ in range(900)}
    counts = {word: rng.choice([1, 1, 5, 24, 25, 125, 700]) for word in sorted(words)}
    variants_df = spelling.group_variants(
        make_vocabulary_df(spark, counts), symbols=symbols
    )
    assert collect_sorted_rows(variants_df) == reference_spelling_groups(counts)


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"word" + "s" * step: 2**step for step in range(10)}
    variants_df = spelling.group_variants(
        make_vocabulary_df(spark, counts), dominance=2
    )
    assert collect_sorted_rows(variants_df) == reference_spelling_groups(counts, 2)
    assert set(collect_sorted_rows(variants_df, "root")) == {("wordsssssssss",)}


def test_words_with_same_reduced_form_avoid_pairwise_comparison(spark):
    # These letters map to the same symbol, so comparing all pairs would take 4e9 steps.
    colliding_words = dict.fromkeys(
        map("".join, itertools.product("aiqy", repeat=8)), 1
    )
    assert (
        spelling.find_single_edit_pairs(
            make_vocabulary_df(spark, colliding_words)
        ).count()
        == len(colliding_words) * 8 * 3
    )


def test_very_long_words_are_processed_in_linear_time(spark):
    long_word = "x" * 100_000
    counts = {
        long_word: 50,
        long_word[1:]: 5,
        "p" + long_word[1:]: 7,
        "y" + long_word[2:] + "y": 9,
    }
    assert collect_sorted_rows(
        spelling.group_variants(make_vocabulary_df(spark, counts))
    ) == reference_spelling_groups(counts)


def test_tokenizes_on_non_letters_and_counts_across_all_rows(spark):
    text = "Colours, COLOURS2colours;colors ÉCOLES écoles short " + "colours " * 2
    rows = [(1, text, None, None)] * 3 + [(None, text, "en", "web")] * 2
    rows += [
        (2, edge_case_text, "en", "web")
        for edge_case_text in [*EDGE_CASE_TEXTS, "seldom " * 4]
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "word", "n", "form", "id", "reduced"
    )
    assert collect_sorted_rows(spelling.find_spelling_variants(docs_df)) == [
        ("colors", "colours", "colours", 5, 1, 25),
        ("colours", None, "colours", 25, 1, None),
        ("Écoles", None, "Écoles", 5, 1, None),
        ("écoles", None, "écoles", 5, 1, None),
    ]


def test_accepts_empty_input_and_rejects_invalid_parameters(spark):
    assert spelling.find_spelling_variants(
        make_documents_from_texts(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(make_vocabulary_df(spark, {}), dominance=1)
    with pytest.raises(ValueError, match="one symbol"):
        spelling.find_single_edit_pairs(make_vocabulary_df(spark, {}), symbols=0)
