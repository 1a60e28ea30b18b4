"""Plans on tables stored in unusual but valid ways."""

import pytest
from sparkrec.operators.split import split_rows
from sparkrec.plans import ingest, matrix_cells, profiling, streams
from sparkrec.plans.common import current_R, load
from tests.fixtures import write_small_tables
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """A copy of the rating log stored as a folder of several part files."""
    base = str(tmp_path_factory.mktemp("parts"))
    load(spark, data_dir("odd"), "movie_ratings").repartition(5).write.parquet(f"{base}/movie_ratings.parquet")
    return base


def test_streams_read_a_folder_of_part_files(spark, parts, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    want = current_R(spark, parts).select("user_id", "movie_id", "rating", "ts")
    found = streams.stream_upsert_ratings(spark, parts)
    assert want.count() > 0 and found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    stats = {r.movie_id: (r.n_ratings, round(r.mean_rating, 9)) for r in streams.stream_movie_stats(spark, parts).collect()}
    batch = {r.movie_id: (r.n_ratings, round(r.mean_rating, 9)) for r in profiling.movie_rating_stats(spark, parts).collect()}
    assert stats == batch


def lines_table(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, raw_line string").write.parquet(f"{folder}/rating_lines.parquet")
    return str(folder)


def test_a_rating_beyond_all_doubles_is_rejected(spark, tmp_path):
    base = lines_table(spark, tmp_path, ["1::2::3::4", "1::2::" + "9" * 400 + "::4"])
    assert [r.line_no for r in ingest.parse_rating_lines(spark, base).collect()] == [0]
    assert ingest.convert_lines_to_csv(spark, base).count() == 1


def test_an_export_without_any_valid_line(spark, tmp_path):
    assert ingest.parse_rating_lines(spark, lines_table(spark, tmp_path, ["", "no rating"])).count() == 0


def test_shape_counts_the_stored_columns(spark, tmp_path):
    small = write_small_tables(spark, str(tmp_path / "a"))
    for name in ("movie_details", "jokes", "joke_ratings", "rating_lines"):
        load(spark, data_dir("sf0.001"), name).selectExpr("*", "1 AS added").write.parquet(f"{small}/{name}.parquet")
    shapes = {r.table_name: r.n_columns for r in profiling.dataset_shape(spark, small).collect()}
    assert shapes["movies"] == 3 and shapes["jokes"] == 3 and shapes["joke_ratings"] == 4


def test_chosen_cells_of_the_small_matrix(spark, tmp_path):
    base = write_small_tables(spark, str(tmp_path / "a"))
    rows = {(r.user_id, r.movie_id): r.rating for r in matrix_cells.chosen_movie_ratings(spark, base, [30, 99]).collect()}
    assert len(rows) == 10 and rows[2, 30] == 2.0 and rows[1, 30] is None and rows[3, 99] is None
    cells = matrix_cells.imputed_cells(spark, base, [(1, 30), (8, 8), (8, 8)]).collect()
    assert len(cells) == 2 and not any(c.rated for c in cells) and len({c.value for c in cells}) == 1
