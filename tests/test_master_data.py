"""Tests for connected components and similarity joins, against all-pairs brute force."""

import random

import pytest

from abasto.operators.components import with_connected_components
from abasto.operators.spellings import link_similar_spellings
from abasto.operators.word_sets import find_similar_texts
from tests import brute_force
from tests.support import assert_same_rows, create_df


def test_connected_components_resolve_long_chains_and_hubs_across_tasks(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 299)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {500})
    components_df = with_connected_components(
        create_df(spark, "node int", zip(nodes)),
        "node",
        create_df(spark, "a int, b int", edges),
        "root",
        local_links=1,
    )
    expected = {
        node: min(component)
        for node, component in brute_force.groups(nodes, edges).items()
    }
    assert dict(components_df.collect()) == expected


def generate_sequence_variants(
    rng: random.Random, alphabet: list[str], sizes: list[int]
) -> list[list[str]]:
    """Generate random sequences, each followed by variants with cumulative small edits."""
    variants = []
    for size in sizes:
        current = rng.choices(alphabet, k=size)
        for _ in range(9):
            variants.append(list(current))
            for _ in range(rng.randint(1, 1 + size // 5)):
                index = rng.randrange(len(current) + 1)
                current[index : index + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
    return variants


@pytest.mark.parametrize(
    ("threshold", "tile_size"), [(80, 2000), (80, 4), (65, 2000), (90, 2000)]
)
def test_spelling_links_yield_same_components_as_brute_force(
    spark, threshold, tile_size
):
    char_lists = generate_sequence_variants(
        random.Random(threshold + tile_size),
        list("ABCDEFGÑ🔧 "),
        [*range(1, 20), 40, 70],
    )
    names = sorted({"".join(chars) for chars in char_lists})
    links = link_similar_spellings(
        create_df(spark, "name string", zip([*names, None])),
        "name",
        threshold,
        tile_size,
    ).collect()
    assert all(brute_force.ratio(a, b) > threshold for a, b in links)
    fuzzy_pairs = brute_force.find_fuzzy_pairs(names, threshold)
    assert brute_force.groups(names, links) == brute_force.groups(names, fuzzy_pairs)


def test_many_variants_of_one_name_produce_few_links(spark):
    names = [f"TALLER DE MANTENIMIENTO {n:03}" for n in range(300)]
    links = link_similar_spellings(
        create_df(spark, "name string", zip(names)), "name"
    ).collect()
    assert len(brute_force.groups(names, links)[names[0]]) == 300
    assert len(links) < 15 * 300
    reversed_df = create_df(spark, "name string", zip(reversed(names)))
    assert_same_rows(link_similar_spellings(reversed_df, "name").collect(), links)


@pytest.mark.parametrize(
    ("threshold", "tile_size"), [("0.8", 2000), ("0.8", 2), ("0.5", 2000)]
)
def test_find_similar_texts_matches_brute_force(spark, threshold, tile_size):
    vocabulary = [f"w{n}" for n in range(150)] + ["común"] * 30
    word_lists = generate_sequence_variants(
        random.Random(tile_size), vocabulary, [*range(1, 16), *range(6, 13), 30, 90]
    )
    texts = [" ".join(words) for words in word_lists]
    texts += ["\n".join(reversed(words)).upper() for words in word_lists[::4]]
    texts += [None, " ", texts[9]]
    pairs_df = find_similar_texts(
        create_df(spark, "text string", zip(texts)), "text", float(threshold), tile_size
    )
    assert_same_rows(
        pairs_df.collect(), brute_force.find_similar_pairs(texts, threshold)
    )
