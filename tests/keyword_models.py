"""Synthetic model tables for tests, in which a single keyword determines each label."""

from tests.support import table

CLASSES = {
    "interaction_type": {
        "other": None,
        "technical_issue": "lag",
        "performance_feedback": "dodge",
        "viewer_request": "please",
        "reaction": "wow",
    },
    "toxicity": {
        "Non_Toxic\r": None,
        "Aggressive_Toxic": "noob",
        "Severe_Toxic ": "trash",
    },
    "emotion": {"Neutral": None, "Excitement": "hype", "Joy": "<LAUGH>"},
}
KEYWORDS = [word for classes in CLASSES.values() for word in classes.values() if word]


def _one_hot(word):
    return [float(word == keyword) for keyword in KEYWORDS]


def model_tables(spark):
    """Build the ``model_tokens`` and ``model_heads`` tables."""
    tokens = [
        (word, 4 + index, *[_one_hot(word)] * 3) for index, word in enumerate(KEYWORDS)
    ]
    heads = [
        (task, index, name, _one_hot(word), 0.0 if word else 2**-20)
        for task, classes in CLASSES.items()
        for index, (name, word) in enumerate(classes.items())
    ]
    return table(spark, "model_tokens", tokens), table(spark, "model_heads", heads)
