"""Jobs that read embedded rows several times still send each text to the model once."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidewire.operators.index import read_stored
from tidewire.operators.models import HashingEmbedder
from tidewire.plans import answers, indexing
from tidewire.sources.tables import load


@pytest.fixture
def embedder(tmp_path):
    class LoggingEmbedder:
        """Leaves one file per call, holding the number of texts."""

        def __init__(self, folder):
            self.folder = str(folder)

        def embed(self, texts):
            with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
                out.write(str(len(texts)))
            return HashingEmbedder().embed(texts)

        def texts(self):
            return sum(int(open(os.path.join(self.folder, name)).read()) for name in os.listdir(self.folder))

    (tmp_path / "calls").mkdir()
    return LoggingEmbedder(tmp_path / "calls")


def test_document_store_embeds_each_text_once(spark, sf001, tmp_path, embedder):
    store = str(tmp_path / "store")
    indexing.write_corpus(spark, sf001, store, embedder=embedder)
    assert embedder.texts() == read_stored(spark, store).select("content").distinct().count() > 0


def test_answers_embed_each_question_once(spark, sf001, embedder):
    questions = load(spark, sf001, "questions").withColumn("vector", F.lit(None).cast("array<float>"))
    answers.answer_questions_from(load(spark, sf001, "index_records"), questions, embedder).collect()
    assert embedder.texts() == questions.where("question <> ''").count() > 0
