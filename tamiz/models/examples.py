"""Training data storage optimised for repeated reads.

Rows are shuffled once and packed into blocks of a few thousand, each an Arrow record batch serialized
into one binary value. Rows are replicated across folds at the block level, so Spark processes each
individual row only once, regardless of the number of folds and epochs. The blocks are stored as Parquet,
partitioned by fold and split (training or validation) with one file per shard, so a pass reads only the
partitions it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths, matrix_to_lists
from tamiz.functions.seeded import random_int64
from tamiz.models.network import Network, to_float64, is_recurrent, compute_outputs
from tamiz.operators.sequences import Encoder, IdLookup
from tamiz.session import overridden, stage_as_parquet
from tamiz.settings import Settings

# Fold number used when a run trains a single model.
DEFAULT_FOLD = 0
# Minimum rows per shard. Recurrent networks do enough work per row to justify much smaller tasks.
MIN_SHARD_ROWS = {"pooled": 2500, "linear": 2500, "recurrent": 500}
MAX_SHARD_ROWS = 2_000_000
# Shards of at least this multiple of the minimum size run long enough that no core should sit idle waiting for them.
LONG_SHARD_FACTOR = 10
# Task results are tree-aggregated on the executors with this fan-in until they fit the byte limit for collection.
FAN_IN, MAX_FETCHED_BYTES = 16, 64 << 20
# Maximum number of shards a task processes together, and the memory budget for their blocks and models.
MAX_TEAM_SHARDS, MAX_TEAM_BYTES = 8, 192 << 20
# These settings make file size negligible in scan planning, so whole files are distributed evenly across cores.
_WHOLE_FILE_READ_CONF = {
    "spark.sql.files.openCostInBytes": "16g",
    "spark.sql.files.maxPartitionBytes": "160g",
}

# Each block records the task that packed it and its sequence number in that task, which determine its shard and order.
_BLOCK_SCHEMA = (
    "fold bigint, validation boolean, task bigint, number bigint, block binary"
)
_TOTALS_SCHEMA = "fold bigint, lane bigint, total binary"

# Maps a fold number and a block to the same block with transformed inputs.
BlockTransform = Callable[[int, pa.RecordBatch], pa.RecordBatch]
# Shards keyed by (fold, shard number), each an iterator of (`validation` flag, block) pairs.
ShardGroup = Mapping[tuple[int, int], Iterator[tuple[bool, pa.RecordBatch]]]
# Maps a shard group to one vector per shard, in the group's order.
ShardAggregator = Callable[[ShardGroup], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ExampleBlocks:
    """Training and validation rows staged as serialized blocks.

    All rows have `target` and `inputs`; training rows also have `weight`, and validation rows have
    their key columns. If `view` is set, tasks apply it to every block on read.
    """

    blocks: DataFrame
    row_schema: str
    folds: Sequence[int]
    shards_per_fold: int
    view: BlockTransform | None = None

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        fold_weights: Mapping[int, Column],
        rows_per_fold: int,
        settings: Settings,
        encoder: Encoder | None = None,
    ) -> ExampleBlocks:
        """Pack rows into blocks. The rows need `tokens` if an `encoder` is given, or precomputed `inputs` otherwise.

        `fold_weights` maps each fold to train to a column of per-row loss weights: null marks a
        validation row, and 0 excludes the row from that fold. `rows_per_fold` is the approximate
        number of training rows per fold.
        """
        if not rows_per_fold:
            raise ValueError("There are no training rows.")
        folds = list(fold_weights)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_shards, n_partitions = plan_shards(
            rows_per_fold, len(folds), n_cores, MIN_SHARD_ROWS[settings.backbone]
        )
        if settings.shards:
            n_shards = n_partitions = settings.shards
        rows = rows.withColumn(
            "weights", F.array(*fold_weights.values()).cast("array<float>")
        )

        encode = encoder.in_task(settings.seq_len) if encoder else None
        if encode:
            rows = rows.withColumnRenamed("tokens", "inputs")
        elif encoder:
            rows = _encode_by_join(rows, folds, encoder, settings.seq_len)
        blocks = (
            rows.select(*keys, "target", "weights", "inputs")
            .repartition(n_partitions, random_int64(settings.seed, "shard", *keys))
            .sortWithinPartitions(random_int64(settings.seed, "mix", *keys), "weights")
            .mapInArrow(_make_block_packer(keys, folds, encode), _BLOCK_SCHEMA)
        )
        if len(folds) > 1:
            partition_id = (
                F.array_position(F.lit(folds), F.col("fold")) - 1
            ) * n_shards + F.col("task") % n_shards
            blocks = blocks.repartitionById(
                len(folds) * n_shards, partition_id.cast("int")
            )
        return cls(
            _stage_blocks(blocks, n_shards),
            rows.select(*keys, "target").schema.toDDL(),
            folds,
            n_shards,
        )

    def as_features(self, backbones: Mapping[int, Network]) -> ExampleBlocks:
        """Return the same shards with each fold's backbone features as inputs. The backbones are not modified.

        Features are several times larger than token ids, so they are materialised only if expensive to compute.
        """
        extract_features = self._applier(
            {fold: backbone.features() for fold, backbone in backbones.items()}
        )
        if not any(is_recurrent(backbone.layers) for backbone in backbones.values()):
            return replace(self, view=extract_features)

        def featurize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for metadata, block in _deserialize_blocks(batches, extract_features):
                yield _serialize_block(metadata, block)

        return replace(
            self,
            blocks=_stage_blocks(
                self.blocks.mapInArrow(featurize_blocks, _BLOCK_SCHEMA),
                self.shards_per_fold,
            ),
        )

    def validation_logits(
        self, networks: Mapping[int, Network], **probe_depths: int
    ) -> DataFrame:
        """Return the validation rows with their `fold` and the `logits` from that fold's network.

        Each `name=depth` in `probe_depths` adds a column `name` with the output of the network's first `depth` layers.
        """
        view = self.view
        transforms = {"logits": self._applier(networks)}
        for name, depth in probe_depths.items():
            transforms[name] = self._applier(
                {
                    fold: replace(n, layers=n.layers[:depth])
                    for fold, n in networks.items()
                }
            )

        def predict_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for metadata, block in _deserialize_blocks(batches, view):
                fold = metadata["fold"]
                rows = block.drop_columns("inputs").append_column(
                    "fold", pa.array(np.full(len(block), fold, np.int32))
                )
                for name, transform in transforms.items():
                    rows = rows.append_column(
                        name,
                        transform(fold, block)["inputs"].cast(pa.list_(pa.float64())),
                    )
                yield rows

        schema = ", ".join(
            [
                self.row_schema,
                "fold int",
                *(f"{name} array<double>" for name in transforms),
            ]
        )
        return self.blocks.filter("validation").mapInArrow(predict_blocks, schema)

    def select(self, folds: Sequence[int], condition: str) -> DataFrame:
        """Return the blocks of `folds` that satisfy a SQL predicate on `validation`."""
        return self.blocks.filter(condition).filter(F.col("fold").isin(*folds))

    def sum_over_shards(
        self,
        folds: Sequence[int],
        condition: str,
        aggregator: ShardAggregator,
        zero_value: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Run `aggregator` over the selected blocks and sum its per-shard vectors by fold.

        `zero_value` is a vector of zeros with the same shape and dtype as those vectors.
        """
        view = self.view
        n_shards = self.shards_per_fold
        dtype = zero_value.dtype
        # During training, each model holds its weights plus the two Adam moments.
        model_bytes = 3 * zero_value.nbytes
        max_bytes = MAX_TEAM_BYTES

        def aggregate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_group in _iter_shard_groups(
                batches, n_shards, view, model_bytes, max_bytes
            ):
                for (fold, shard), total in zip(
                    shard_group, aggregator(shard_group), strict=True
                ):
                    yield pa.record_batch(
                        {"fold": [fold], "lane": [shard], "total": [total.tobytes()]}
                    )

        def sum_totals(totals: pa.Table) -> np.ndarray:
            return sum(
                np.frombuffer(total.as_buffer(), dtype)
                for total in totals.sort_by("lane")["total"]
            )

        def merge_bucket(bucket: pa.Table) -> pa.Table:
            return (
                bucket.slice(0, 1)
                .drop_columns("total")
                .append_column("total", [[sum_totals(bucket).tobytes()]])
            )

        totals, n_buckets = (
            self.select(folds, condition).mapInArrow(aggregate_shards, _TOTALS_SCHEMA),
            n_shards,
        )
        while (
            n_buckets > 1
            and len(folds) * n_buckets * zero_value.nbytes > MAX_FETCHED_BYTES
        ):
            n_buckets = math.ceil(n_buckets / FAN_IN)
            buckets = totals.withColumn("lane", F.col("lane") % n_buckets).groupBy(
                "fold", "lane"
            )
            totals = buckets.applyInArrow(merge_bucket, _TOTALS_SCHEMA)
        with overridden(totals.sparkSession, _WHOLE_FILE_READ_CONF):
            collected = totals.toArrow()
        return {
            fold: zero_value + sum_totals(collected.filter(pc.field("fold") == fold))
            for fold in folds
        }

    def _applier(self, networks: Mapping[int, Network]) -> BlockTransform:
        """Return an executor-side function that replaces a block's inputs with the outputs of its fold's network."""
        layers = next(iter(networks.values())).layers
        sc = self.blocks.sparkSession.sparkContext
        broadcast_weights = {
            fold: sc.broadcast(network.weights) for fold, network in networks.items()
        }

        def apply_network(fold: int, block: pa.RecordBatch) -> pa.RecordBatch:
            (outputs,) = compute_outputs(
                [layers],
                to_float64(broadcast_weights[fold].value),
                *flatten_inputs(block),
            )
            # The low-order bits of a matrix product depend on the other rows in the batch; casting to float32 drops them.
            return block.drop_columns("inputs").append_column(
                "inputs", matrix_to_lists(outputs.astype(np.float32))
            )

        return apply_network


def flatten_inputs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's inputs as flat values and per-row lengths."""
    return block["inputs"].flatten().to_numpy(), list_lengths(block["inputs"])


def plan_shards(
    n_rows: int, n_folds: int, n_cores: int, min_rows: int
) -> tuple[int, int]:
    """Return the shard count for a fold of `n_rows` rows, and the packing task count, which is a multiple of it.

    Model averaging makes more progress per epoch with fewer shards, so there are only as many as the cores can run.
    Long-running shards are split further, until every wave of tasks occupies all cores.
    """
    max_useful_tasks = max(1, min(n_cores, n_rows // min_rows))
    n_shards = n_cores // math.gcd(n_cores, n_folds)
    if n_rows // n_shards < LONG_SHARD_FACTOR * min_rows:
        n_shards = min(n_cores // n_folds, max_useful_tasks)
    n_shards = max(1, n_shards, math.ceil(n_rows / MAX_SHARD_ROWS))
    return n_shards, n_shards * max(1, max_useful_tasks // n_shards)


def _stage_blocks(blocks: DataFrame, n_shards: int) -> DataFrame:
    partition_cols = ["fold", "validation"]
    sorted_blocks = blocks.sortWithinPartitions(
        *partition_cols, F.col("task") % n_shards, "number", "task"
    )
    return stage_as_parquet(sorted_blocks, partition_cols).select(*blocks.columns)


def _encode_by_join(
    rows: DataFrame, folds: list[int], encoder: Encoder, seq_len: int
) -> DataFrame:
    """Replicate each row per fold and encode each copy for its own fold, for vocabularies too large to broadcast."""
    exploded = rows.drop("fold").select(
        "*", F.posexplode(F.lit(folds)).alias("_place", "fold")
    )
    masked = exploded.withColumn(
        "weights",
        F.expr("transform(weights, (weight, place) -> if(place = _place, weight, 0F))"),
    )
    return encoder.encode(masked, seq_len).withColumnRenamed("token_ids", "inputs")


def _make_block_packer(
    keys: Sequence[str], folds: Sequence[int], encode: IdLookup | None
) -> Callable:
    """Return a `mapInArrow` function that packs each batch of rows into a training and a validation block per fold."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, batch in enumerate(batches):
            inputs_by_fold = (
                encode(batch["inputs"], folds)
                if encode
                else [batch["inputs"]] * len(folds)
            )
            for fold_index, (fold, inputs) in enumerate(zip(folds, inputs_by_fold)):
                weight = pc.list_element(batch["weights"], fold_index)
                rows = batch.select([*keys, "target"]).append_column("inputs", inputs)
                training_rows = (
                    rows.drop_columns(list(keys))
                    .append_column("weight", weight)
                    .filter(pc.greater(weight, 0))
                )
                for is_validation, block in (
                    (False, training_rows),
                    (True, rows.filter(weight.is_null())),
                ):
                    if len(block):
                        yield _serialize_block(
                            {
                                "fold": fold,
                                "validation": is_validation,
                                "task": partition_id,
                                "number": batch_index,
                            },
                            block,
                        )

    return pack_batches


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
    n_shards: int,
    view: BlockTransform | None,
    model_bytes: int,
    max_bytes: int,
) -> Iterator[ShardGroup]:
    """Collect a task's shards, which arrive sequentially, into groups whose shards can be read in lockstep.

    Blocks are prefetched until the group's memory budget is reached. The rest of its last shard is read lazily.
    """

    def apply_view(
        entries: Iterator[tuple[dict, pa.RecordBatch]],
    ) -> Iterator[tuple[bool, pa.RecordBatch]]:
        return (
            (metadata["validation"], view(metadata["fold"], block) if view else block)
            for metadata, block in entries
        )

    shard_group, used_bytes = {}, 0
    for shard_key, shard_entries in groupby(
        _deserialize_blocks(batches, None),
        lambda entry: (entry[0]["fold"], entry[0]["task"] % n_shards),
    ):
        # A shard's training and validation splits are separate files, and other files may be read between them.
        if shard_key in shard_group:
            yield shard_group
            shard_group, used_bytes = {}, 0
        prefetched = []
        used_bytes = used_bytes + model_bytes
        while used_bytes < max_bytes and (entry := next(shard_entries, None)):
            prefetched.append(entry)
            used_bytes += entry[1].nbytes
        shard_group[shard_key] = apply_view(chain(prefetched, shard_entries))
        if used_bytes >= max_bytes or len(shard_group) == MAX_TEAM_SHARDS:
            yield shard_group
            shard_group, used_bytes = {}, 0
    if shard_group:
        yield shard_group


def _serialize_block(metadata: dict, block: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as stream:
        stream.write_batch(block)
    return pa.RecordBatch.from_pylist(
        [{**metadata, "block": sink.getvalue().to_pybytes()}]
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], view: BlockTransform | None
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        for metadata, serialized in zip(
            batch.drop_columns("block").to_pylist(), batch["block"]
        ):
            block = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
            yield metadata, view(metadata["fold"], block) if view else block
