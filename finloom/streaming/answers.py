"""Monitor the answer quality of assistants in production."""

from functools import partial

from pyspark.sql import DataFrame

from finloom.operators.answers import (
    AGENT_DAY_KEY,
    daily_quality,
    daily_score_sums,
    filter_by_kind,
    score_answers,
)
from finloom.operators.versions import add_totals
from finloom.session import ensure_min_partitions
from finloom.sources.incremental import MergeTable
from finloom.sources.location import Location
from finloom.streaming.job import StreamJob


class AnswerQualityStream(StreamJob):
    """Scores logged answers and updates daily aggregates per assistant, including late-arriving answers."""

    def __init__(self, folder: Location, questions: DataFrame):
        super().__init__(folder)
        self.questions = questions
        self._sums = MergeTable(folder / "daily_scores", AGENT_DAY_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scores = score_answers(
            filter_by_kind(ensure_min_partitions(batch), "answer"), self.questions
        )
        self._sums.merge(
            daily_score_sums(scores), partial(add_totals, keys=AGENT_DAY_KEY), batch_id
        )

    def daily_quality(self) -> DataFrame:
        return daily_quality(self._sums.read())
