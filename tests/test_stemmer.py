"""The Porter2 stemmer on words with published stems."""

import pytest

from sprintlens.functions.stemmer import stem

PAIRS = {
    "running": "run", "features": "featur", "ponies": "poni", "ties": "tie", "caresses": "caress",
    "generously": "generous", "skies": "sky", "dying": "die", "news": "news", "bob's": "bob",
    "consign": "consign", "consigned": "consign", "consignment": "consign", "consistency": "consist",
    "consolation": "consol", "consolatory": "consolatori", "conspiracy": "conspiraci",
    "conspirator": "conspir", "constable": "constabl", "knackeries": "knackeri", "kneeling": "kneel",
    "knightly": "knight", "knitting": "knit", "knives": "knive", "hopping": "hop", "hoping": "hope",
    "luxuriating": "luxuri", "cries": "cri", "gas": "gas", "gaps": "gap", "kiwis": "kiwi",
    "cry": "cri", "by": "by", "say": "say", "controlling": "control", "abilities": "abil",
    "relational": "relat", "effective": "effect", "generate": "generat", "communication": "communic",
    "innings": "inning", "succeeded": "succeed", "eye": "eye", "quickly": "quick", "email_id": "email_id",
    "$9": "$9", "5": "5", "inning's": "inning", "succeed's": "succeed", "proceed's": "proceed",
    "succeeding": "succeed", "exceeds": "exceed", "herrings": "herring",
}


@pytest.mark.parametrize("word,expected", sorted(PAIRS.items()))
def test_stem(word, expected):
    assert stem(word) == expected
