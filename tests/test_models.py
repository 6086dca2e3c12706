import random
import struct

import pytest
from pyspark.sql import functions as F

from quadbyte.operators import layouts
from quadbyte.plans.common import RECORDS_SQL
from quadbyte.plans.integrity import (
    classify_file_layout,
    constant_runs,
    score_unusual_chunks,
)
from quadbyte.sources.versions import read_table
from tests.helpers import (
    NOON,
    split_into_blocks,
    make_df,
    pack,
    collect_sorted,
    run_sql,
    make_spans,
    unpack,
    write_tables,
)


def test_classifier_is_accurate_on_held_out_files(spark, data_dir, tmp_path):
    tables = str(data_dir / "sf0.1")
    result = classify_file_layout(spark, tables, str(tmp_path))
    predictions = {row.file_id: row for row in result.collect()}
    _, sizes = run_sql(
        tables, f"WITH {RECORDS_SQL} SELECT file_id, size_bytes FROM files"
    )
    assert len(predictions) == len(sizes)
    for file_id, size in sizes:
        _, layout, confidence = predictions[file_id]
        assert (
            (layout, confidence) == (None, None) if size < 64 else 0 < confidence <= 1
        )

    _, labels = run_sql(
        tables, "SELECT file_id, layout FROM file_labels WHERE held_out"
    )
    label_pairs = [
        (predictions[file].layout, label)
        for file, label in labels
        if file in predictions
    ]
    matches = [
        predicted == label for predicted, label in label_pairs if predicted is not None
    ]
    assert sum(matches) / len(matches) >= 0.9
    report = (
        read_table(spark, str(tmp_path / "accuracy")).filter("label IS NULL").first()
    )
    assert (report.files, report.accuracy) == (
        len(matches),
        pytest.approx(sum(matches) / len(matches)),
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    rng = random.Random(8)
    files = {
        file_id: (
            unpack(struct.pack(">40f", *(rng.gauss(0, 50) for _ in range(40))))
            if file_id % 2
            else [rng.getrandbits(32) for _ in range(40)]
        )
        for file_id in range(30)
    }
    ground_truth = [
        (file_id, "f32be" if file_id % 2 else "u32be", file_id >= 20)
        for file_id in files
    ]
    labels_df = make_df(spark, ground_truth, "file_labels")
    mislabeled_df = labels_df.withColumn(
        "layout", F.when(F.col("held_out"), "text").otherwise(labels_df.layout)
    )
    features_df = layouts.layout_features(make_spans(spark, files, 7))

    def train_and_predict(features_df, labels_df):
        assert layouts.train_layout_model(features_df, labels_df, str(tmp_path))
        return collect_sorted(layouts.predict_layouts(features_df, str(tmp_path)))

    baseline = train_and_predict(features_df, labels_df)
    assert [row[:2] for row in baseline] == [row[:2] for row in ground_truth]
    assert train_and_predict(features_df.repartition(5), mislabeled_df) == baseline


def test_predictions_are_null_without_training_files(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        file_blocks=split_into_blocks(1, bytes(63), [9])
        + split_into_blocks(2, bytes(64), [9]),
        file_labels=[(1, "u32be", False), (2, "u32be", True)],
    )
    assert collect_sorted(classify_file_layout(spark, tables)) == [
        (1, None, None),
        (2, None, None),
    ]


def test_classifier_trains_on_single_file(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        file_blocks=split_into_blocks(1, bytes(64), [9])
        + split_into_blocks(2, b"1," * 40, [9]),
        file_labels=[(1, "u64be", False)],
    )
    assert collect_sorted(classify_file_layout(spark, tables)) == [
        (1, "u64be", 1.0),
        (2, "u64be", 1.0),
    ]


def test_corrupt_chunks_rank_first_within_dataset(spark, tmp_path):
    rng = random.Random(9)
    random_data = bytearray(rng.randbytes(60 * 1024 + 8))
    counter = bytearray(pack(range(10**6, 10**6 + 3 * 60 * 256, 3)))
    zeros = bytearray(60 * 1024)

    # Inject synthetic corruption: zeroed bytes, embedded text, wrong byte order and noise.
    random_data[5 * 1024 + 100 : 5 * 1024 + 500] = bytes(400)
    random_data[20 * 1024 : 21 * 1024] = b"1234567," * 128
    counter[7 * 1024 : 8 * 1024] = pack(range(10**6, 10**6 + 256), "<")
    zeros[9 * 1024 : 9 * 1024 + 200] = rng.randbytes(200)

    files = dict(enumerate(map(bytes, (random_data, counter, zeros)), 1))
    tables = write_tables(
        tmp_path,
        data_files=[(file_id, file_id, "file", None, NOON) for file_id in files],
        file_blocks=[
            row for file in files.items() for row in split_into_blocks(*file, [999])
        ],
    )
    ranked_df = score_unusual_chunks(spark, tables)
    anomalies_df = ranked_df.filter("score > 6").select(
        "dataset_id", "start_byte", "place"
    )
    assert collect_sorted(anomalies_df) == [
        (1, 5120, 2),
        (1, 20480, 1),
        (2, 7168, 1),
        (3, 9216, 1),
    ]


def test_chunks_are_ranked_by_descending_score_per_dataset(spark, tables):
    rows_by_dataset = {}
    for row in score_unusual_chunks(spark, tables).orderBy("place").collect():
        rows_by_dataset.setdefault(row.dataset_id, []).append(row)
    for rows in rows_by_dataset.values():
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(0 < row.end_byte - row.start_byte <= 1024 for row in rows)


def test_all_chunks_are_ranked_when_many_are_corrupt(spark, tmp_path):
    rng = random.Random(10)

    # Inject synthetic corruption: every fifth chunk is zero-filled.
    data = b"".join(bytes(1024) + rng.randbytes(4096) for _ in range(30))
    catalog = [(1, 1, "file", None, NOON)]
    tables = write_tables(
        tmp_path, data_files=catalog, file_blocks=split_into_blocks(1, data, [999])
    )
    ranked_rows = score_unusual_chunks(spark, tables).orderBy("place").collect()
    assert len(ranked_rows) == 150
    assert {row.start_byte for row in ranked_rows[:30]} == set(
        range(0, len(data), 5120)
    )


def test_constant_runs_are_anomalous_in_datasets_with_few_repeats(
    spark, data_dir, tmp_path
):
    tables = str(data_dir / "sf0.1")
    ranked_df = score_unusual_chunks(spark, tables, str(tmp_path))
    low_repeat_df = read_table(spark, str(tmp_path / "profiles")).filter(
        "trait = 'repeats' AND usual = 0"
    )
    overlap_expr = "least(end_byte / 4, start_idx + run_length) - greatest(start_byte / 4, start_idx)"
    runs_df = constant_runs(spark, tables)
    joined_df = ranked_df.join(low_repeat_df, "dataset_id", "semi").join(
        runs_df, "file_id"
    )
    scores = [row.score for row in joined_df.filter(f"{overlap_expr} >= 32").collect()]
    assert len(scores) > 100 and min(scores) > 6
