"""Incrementally update the king rankings as CSV exports upsert battles."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.operators.battles import (
    BATTLE_KEY,
    EXPORT_VERSION_COLUMNS,
    get_latest_records,
    parse_exports,
)
from pairstats.operators.ordering import with_rank
from pairstats.operators.tables import latest_per_key, sum_deltas
from pairstats.sources.batch_table import BatchTable, ChangeLog
from pairstats.streaming.base import StreamJob
from pairstats.workspace import materialize

_KING_COLUMNS = [BATTLE_KEY, "attacker_king", "defender_king"]


def _get_latest_battles(records: DataFrame) -> DataFrame:
    return latest_per_key(records, [BATTLE_KEY], EXPORT_VERSION_COLUMNS)


def _to_king_count_deltas(battles: DataFrame, weight: int) -> DataFrame:
    unpivot_expr = (
        "stack(2, 'attacker', attacker_king, 'defender', defender_king) AS (side, king)"
    )
    return battles.selectExpr(unpivot_expr, f"bigint({weight}) AS battle_count")


class KingRankingStream(StreamJob):
    """Counts each king's battles per side, using ``battles`` as the initial snapshot.

    The latest exported record of each battle wins, regardless of arrival order. Each micro-batch
    retracts the previous counts of its battles and adds the updated ones. ``battles`` must not
    change over the lifetime of the stream.
    """

    input_schema = "line_id bigint, exported_at timestamp_ntz, line string"

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        files_per_batch: int | None = None,
        *,
        battles: DataFrame,
    ):
        super().__init__(spark, input_path, output_path, files_per_batch)
        self._battles = battles.select(*_KING_COLUMNS)

    @cached_property
    def records(self) -> ChangeLog:
        king_schema = "battle_number bigint, attacker_king string, defender_king string"
        table = self.table(
            "records", f"{king_schema}, exported_at timestamp_ntz, line_id bigint"
        )
        return ChangeLog(table, _get_latest_battles)

    @cached_property
    def counts(self) -> BatchTable:
        return self.table("counts", "side string, king string, battle_count bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_exports(stream_df).select(
            *_KING_COLUMNS, *EXPORT_VERSION_COLUMNS, "status"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(get_latest_records(batch_df).drop("status"))
        history_df = self.records.read(before=batch_id).unionByName(
            self._battles, allowMissingColumns=True
        )
        before_df = materialize(
            _get_latest_battles(history_df.join(updates_df, BATTLE_KEY, "semi"))
        )
        after_df = _get_latest_battles(before_df.unionByName(updates_df))
        deltas_df = _to_king_count_deltas(before_df, -1).union(
            _to_king_count_deltas(after_df, 1)
        )
        counts_df = sum_deltas(self._counted(batch_id).union(deltas_df), "battle_count")
        self.records.add(batch_id, updates_df)
        self.counts.replace(batch_id, counts_df)

    def result(self) -> DataFrame:
        counts_df = self._counted(self.counts.next_batch_id)
        ranked_df = with_rank(counts_df, [desc("battle_count"), "king"], by=["side"])
        return ranked_df.select("side", "rank", "king", "battle_count")

    def _counted(self, before_batch_id: int) -> DataFrame:
        if before_batch_id == 0:
            return sum_deltas(_to_king_count_deltas(self._battles, 1), "battle_count")
        return self.counts.read(before_batch_id)
