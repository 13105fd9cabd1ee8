"""Monthly publications of the current isolation readings."""

from __future__ import annotations

import datetime as dt

from feedstar.plans.publications import PUBLICATIONS_DATABASE, isolation_publication_versions

FEED = ("nm_arquivo string, nr_linha int, ts_recebimento timestamp_ntz, ds_municipio string, cd_municipio_ibge int, "
        "populacao_estimada_2020 int, ds_uf string, data string, media_indice_isolamento string")


def _line(month, number, code, day, index):
    return f"{month:02d}.csv", number, dt.datetime(2021, month, 20, 8), "ALFA", code, 10, "SP", day, index


def test_months_are_published_with_few_jobs_and_their_changes_counted(spark, tmp_path):
    # made-up readings: a correction to NULL and back, one repeated unchanged, a line loaded twice, and months without a usable reading
    lines = [_line(1, 1, 1, "01/01", "40%"), _line(1, 2, 1, "01/01", "41%"), _line(1, 3, 2, "02/01", "50%"),
             _line(2, 1, 1, "01/01", "?"), _line(2, 2, 2, "02/01", "50%"), _line(2, 3, 1, "03/02", "42%"), _line(2, 3, 1, "03/02", "42%"),
             _line(3, 1, None, "01/03", "40%"),
             _line(5, 1, 1, "01/01", "41%"), _line(5, 2, 3, "04/05", "30%"),
             _line(6, 1, 1, None, "40%")]
    spark.createDataFrame(lines, FEED).write.parquet(f"{tmp_path}/isolation_feed.parquet")
    sc = spark.sparkContext
    sc.setJobGroup(str(tmp_path), "publications")
    try:
        rows = isolation_publication_versions(spark, str(tmp_path)).orderBy("versao").collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.catalog.setCurrentDatabase("default")
    assert [tuple(r) for r in rows] == [(1, 2021, 1, 2, 2, 0), (2, 2021, 2, 3, 1, 1), (3, 2021, 3, 3, 0, 0),
                                        (4, 2021, 5, 4, 1, 1), (5, 2021, 6, 4, 0, 0)]
    current = spark.table(f"{PUBLICATIONS_DATABASE}.leituras_correntes")
    assert sorted((r.cd_municipio_ibge, str(r.dt_leitura), r.pct_indice_isolamento) for r in current.collect()) == [
        (1, "2021-01-01", 41), (1, "2021-02-03", 42), (2, "2021-01-02", 50), (3, "2021-05-04", 30)]
    # A publication is one merge; looking into the stored files again and again would take most of its time.
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) <= 8 * len(rows)
