"""Test inference from a directory of exported models, with stubbed ONNX Runtime sessions."""

from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from chatgauge.frames import create_small_df
from chatgauge.functions.labels import TASKS
from chatgauge.models.exported import ExportedModels
from chatgauge.models.labeler import ModelLoadError
from tests.support import collect_sorted_tuples

VOCABULARY = {"<s>": 0, "one": 1, "two": 2, "<pad>": 3, "<unk>": 4, "poison": 5}


@pytest.fixture
def model_folder(tmp_path, monkeypatch):
    """Set up stub models that one-hot encode tokens, so the predicted class is the most frequent token ID."""
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, "<unk>"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A", special_tokens=[("<s>", 0)]
    )
    for name in (
        "interaction_model_onnx",
        "emotion_encoder_onnx",
        "toxicity_encoder_onnx",
    ):
        (tmp_path / name).mkdir()
        tokenizer.save(str(tmp_path / name / "tokenizer.json"))
    (tmp_path / "emotion_labels.txt").write_bytes(
        b"Calm\r\nJoy \r\nAnger\r\nFear\r\nDoubt\r\n"
    )
    (tmp_path / "toxicity_labels.txt").write_text(
        "non_toxic\nmild_toxic\nsevere_toxic\naggressive_toxic\nunclear"
    )

    def run_encoder(feed):
        return [np.eye(5)[feed["input_ids"]]]

    def run_sequence_classifier(feed):
        return [(run_encoder(feed)[0] * feed["attention_mask"][..., None]).sum(axis=1)]

    def run_head(feed):
        return [
            feed["features"].argmax(axis=1),
            [dict(enumerate(row[:3])) for row in feed["features"]],
        ]

    def fake_open_session(path):
        is_head = path.name != "model.onnx"
        model_fn = (
            run_head
            if is_head
            else (
                run_sequence_classifier
                if "interaction" in path.parent.name
                else run_encoder
            )
        )
        inputs = [
            SimpleNamespace(name=name)
            for name in (["features"] if is_head else ["input_ids", "attention_mask"])
        ]
        return SimpleNamespace(
            run=lambda _, feed: model_fn(feed),
            get_inputs=lambda: inputs,
            get_outputs=lambda: [0, 1],
        )

    monkeypatch.setattr("chatgauge.models.exported._open_session", fake_open_session)
    return tmp_path


def messages(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "row_id int, message string")


def test_inference_ignores_padding_preserves_row_alignment_and_isolates_failures(
    spark, model_folder
):
    cases = {
        "two " * 300 + "one " * 400: ("anger", "severe_toxic", "viewer_request"),
        "one one": ("joy", "mild_toxic", "performance_feedback"),
        None: ("neutral", "unknown", "other"),
        "one poison": ("neutral", "unknown", "other"),
        "": ("calm", "non_toxic", "technical_issue"),
    }
    labelled_df = ExportedModels(spark, str(model_folder), pass_size=3).label(
        messages(spark, cases)
    )
    assert [
        row[1:] for row in collect_sorted_tuples(labelled_df, "row_id", *TASKS)
    ] == list(cases.values())
    assert collect_sorted_tuples(
        labelled_df.filter("inference_error LIKE 'IndexError%'"), "message"
    ) == [("one poison",)]


def test_with_probabilities_accepts_one_map_per_row(spark, model_folder):
    messages_df = messages(spark, ["one two two", None, "one"])
    scored_df = ExportedModels(spark, str(model_folder)).with_probabilities(
        messages_df, "emotion"
    )
    expected = [(0, [0.25, 0.25, 0.5]), (1, None), (2, [0.5, 0.5, 0])]
    assert (
        collect_sorted_tuples(scored_df, "row_id", "emotion_probabilities") == expected
    )


def test_corrupt_tokenizer_fails_at_load_time(spark, model_folder):
    (model_folder / "emotion_encoder_onnx" / "tokenizer.json").write_text("{")
    with pytest.raises(ModelLoadError, match="emotion"):
        ExportedModels(spark, str(model_folder))


def test_incompatible_model_artifacts_fail_at_load_time(spark, model_folder):
    (model_folder / "toxicity_labels.txt").write_text("only one label")
    with pytest.raises(ModelLoadError, match="toxicity"):
        ExportedModels(spark, str(model_folder))
