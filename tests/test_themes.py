"""Themes of the idea wall: planted themes are found again, and every visible
idea gets one. The ideas are made up."""

import random
from collections import Counter

import pytest

from cafebook.operators.themes import idea_themes

SCHEMA = "id long, visible boolean, idee string"
TOPICS = {
    "jardin": "jardin potager graines compost terre semis fleurs tomates arrosage plantes",
    "musique": "musique concert guitare chorale piano chansons scène rythme orchestre violon",
    "repas": "soupe crêpes cuisine goûter recettes gâteaux légumes repas marmite dessert",
    "vélo": "vélo réparation pneus freins outils atelier-vélo chaîne pompe guidon selle",
}


@pytest.fixture(scope="module")
def wall(spark):
    rng = random.Random(8)
    rows, topic_of = [], {}
    for i in range(800):
        topic = rng.choice(list(TOPICS))
        words = [*rng.choices(TOPICS[topic].split(), k=rng.randint(3, 9)),
                 *rng.choices("pour avec dans samedi dimanche quartier voisins idée".split(), k=3)]
        rng.shuffle(words)
        rows.append((i, True, " ".join(words)))
        topic_of[i] = topic
    rows += [(900, True, None), (901, True, "💡 !"), (902, True, "pour les"), (903, False, "jardin"), (904, None, "jardin")]
    return idea_themes(spark.createDataFrame(rows, SCHEMA), themes=4).collect(), topic_of


def test_planted_themes_are_found(wall):
    rows, topic_of = wall
    themes = {}
    for r in rows:
        if r["theme"]:
            themes.setdefault(r["theme"], Counter())[topic_of[r["id"]]] += 1
    assert len(themes) == 4 and {c.most_common(1)[0][0] for c in themes.values()} == set(TOPICS)
    assert sum(max(c.values()) for c in themes.values()) >= 0.95 * len(topic_of)
    for r in rows:
        if r["theme"]:
            assert set(r["typical"]) <= set(TOPICS[themes[r["theme"]].most_common(1)[0][0]].split())


def test_every_visible_idea_has_one_theme(wall):
    rows, topic_of = wall
    assert sorted(r["id"] for r in rows) == [*topic_of, 900, 901, 902]
    sizes = Counter(r["theme"] for r in rows)
    assert all(r["ideas"] == sizes[r["theme"]] for r in rows)
    assert {r["id"] for r in rows if r["theme"] == 0} == {900, 901, 902}
    largest_first = [sizes[t] for t in range(1, 5)]
    assert largest_first == sorted(largest_first, reverse=True)


def test_few_ideas(spark):
    assert idea_themes(spark.createDataFrame([], SCHEMA)).count() == 0
    same = idea_themes(spark.createDataFrame([(i, True, "un jardin") for i in range(3)], SCHEMA)).collect()
    assert {(r["theme"], r["ideas"], *r["typical"]) for r in same} == {(1, 3, "jardin")}
