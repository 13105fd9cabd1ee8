"""SQL text fragments shared by the reference queries of the jobs.

Each job that has an exact answer also carries that answer as plain SQL
(DuckDB dialect, over the raw tables registered as views under their own
names).  The test suite runs both and compares the results.  The fragments
below spell the cleaning rules once, so every reference query states them
the same way.  They use only regular expressions without look-around,
which every common engine supports.
"""

from __future__ import annotations


def trim_ws(x: str) -> str:
    """Text without surrounding white space."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def fold(x: str) -> str:
    """Upper case, accents removed, trimmed."""
    return trim_ws(f"strip_accents(upper({x}))")


def first_word(x: str) -> str:
    """Leading run of letters and hyphens after optional white space."""
    return rf"regexp_extract({x}, '^\s*([\p{{L}}-]+)', 1)"


def normal_name(x: str) -> str:
    """Upper case, accents removed, trimmed, inner white space collapsed."""
    return rf"regexp_replace({fold(x)}, '\s+', ' ', 'g')"


def percent(x: str) -> str:
    """Whole-number percentage of index text such as ``45%``."""
    rest = f"replace({x}, '%', '')"
    pat = r"'^ *([+-]?[0-9]+)(\.[0-9]+)? *$'"
    return f"CASE WHEN regexp_matches({rest}, {pat}) THEN try_cast(regexp_extract({rest}, {pat}, 1) AS INTEGER) END"


def fixed_year_date(x: str, year: int = 2022) -> str:
    """Reading date of ``weekday, dd/MM`` text with a fixed year."""
    tok = rf"CASE WHEN regexp_matches({x}, '\s([0-9]+/[0-9]+)$') THEN regexp_extract({x}, '\s([0-9]+/[0-9]+)$', 1) ELSE {x} END"
    return (f"CASE WHEN regexp_matches({tok}, '^[0-9]{{2}}/[0-9]{{2}}$') "
            f"THEN try_strptime(({tok}) || '/{year}', '%d/%m/%Y')::DATE END")


_LAST_TOKEN = r"'(?s)^.*(?:^|[^0-9/])([0-9]{1,2})/([0-9]{1,2})(?:/([0-9]{4}))?(?:[^0-9/]|$)'"


def _valid_date(y: str, m: str, d: str) -> str:
    """``make_date`` guarded by a calendar check, NULL for impossible dates."""
    return (f"CASE WHEN ({y}) BETWEEN 1 AND 9999 AND ({m}) BETWEEN 1 AND 12 AND ({d}) >= 1 "
            f"AND ({d}) <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END")


def arrival_date(x: str, arrival: str) -> str:
    """Reading date of the last D/M[/YYYY] token, a missing year taken from ``arrival``."""
    d = f"try_cast(regexp_extract({x}, {_LAST_TOKEN}, 1) AS INTEGER)"
    m = f"try_cast(regexp_extract({x}, {_LAST_TOKEN}, 2) AS INTEGER)"
    y = f"try_cast(regexp_extract({x}, {_LAST_TOKEN}, 3) AS INTEGER)"
    cand = _valid_date(f"CAST(year({arrival}) AS INTEGER) - CAST(k AS INTEGER)", "p.m", "p.d")
    yearless = (f"list_max(list_filter(list_transform(range(0, 9), lambda k: {cand}), "
                f"lambda c: c <= {arrival}))")
    return (f"(SELECT CASE WHEN p.d IS NULL THEN NULL WHEN p.y IS NOT NULL THEN {_valid_date('p.y', 'p.m', 'p.d')} "
            f"ELSE {yearless} END FROM (SELECT {d} AS d, {m} AS m, {y} AS y) p)")


def isolation_silver(year: int = 2022) -> str:
    """Silver rows of the isolation feed as a sub-select."""
    dt = fixed_year_date("data", year)
    return (f"SELECT cd_municipio_ibge, populacao_estimada_2020 AS qtd_populacao_estimada, ds_uf, ds_municipio, "
            f"{dt} AS dt_pesquisa, {percent('media_indice_isolamento')} AS pct_indice_isolamento, "
            f"CAST(year({dt}) AS INTEGER) AS ano, CAST(month({dt}) AS INTEGER) AS mes FROM isolation_feed")


def municipality_dimension() -> str:
    """Distinct municipality tuples numbered in attribute order, NULLs last."""
    return ("SELECT cd_municipio_ibge, ds_municipio, ds_uf, qtd_populacao_estimada, "
            "row_number() OVER (ORDER BY cd_municipio_ibge ASC NULLS LAST, ds_municipio ASC NULLS LAST, "
            "ds_uf ASC NULLS LAST, qtd_populacao_estimada ASC NULLS LAST) AS sk_municipio "
            "FROM (SELECT DISTINCT cd_municipio_ibge, ds_municipio, ds_uf, "
            "populacao_estimada_2020 AS qtd_populacao_estimada FROM isolation_feed)")


def isolation_fact(null_safe: bool = False) -> str:
    """Distinct silver rows with the municipality key looked up and numbered."""
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    on = " AND ".join(f"s.{c} {eq} d.{c}" for c in
                      ["cd_municipio_ibge", "ds_municipio", "ds_uf", "qtd_populacao_estimada"])
    return (f"SELECT pct_indice_isolamento, dt_pesquisa, ano, mes, sk_municipio, "
            f"row_number() OVER (ORDER BY sk_municipio ASC NULLS LAST, dt_pesquisa ASC NULLS LAST, "
            f"pct_indice_isolamento ASC NULLS LAST) AS sk_isolamento FROM ("
            f"SELECT s.pct_indice_isolamento, s.dt_pesquisa, s.ano, s.mes, d.sk_municipio "
            f"FROM (SELECT DISTINCT * FROM ({isolation_silver()})) s "
            f"LEFT JOIN ({municipality_dimension()}) d ON {on})")


def dated_readings() -> str:
    """Feed rows with arrival date, arrival-based reading date and parsed index."""
    arrival = "CAST(ts_recebimento AS DATE)"
    return (f"SELECT *, {arrival} AS dt_recebimento, {arrival_date('data', arrival)} AS dt_leitura, "
            f"{percent('media_indice_isolamento')} AS pct FROM isolation_feed")


def typed_cases() -> str:
    """Typed case rows, one per staged row."""
    conditions = ["asma", "cardiopatia", "diabetes", "doenca_hematologica", "doenca_hepatica",
                  "doenca_neurologica", "doenca_renal", "imunodepressao", "obesidade", "pneumopatia",
                  "puerpera", "sindrome_de_down"]
    flags = ", ".join(f"CASE {fold(c)} WHEN 'SIM' THEN true WHEN 'NAO' THEN false END AS {c}" for c in conditions)
    t_age = trim_ws("idade")
    age = (rf"CASE WHEN regexp_matches({t_age}, '^[+-]?[0-9]+(\.0)?$') "
           rf"THEN try_cast(regexp_extract({t_age}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")
    t_dt = trim_ws("data_inicio_sintomas")
    onset = (f"coalesce(CASE WHEN regexp_matches({t_dt}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
             f"THEN try_strptime({t_dt}, '%d/%m/%Y')::DATE END, "
             f"CASE WHEN regexp_matches({t_dt}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
             f"THEN try_strptime({t_dt}, '%Y-%m-%d')::DATE END)")
    mun = normal_name("municipio")
    return (f"SELECT nm_arquivo, nr_linha, {flags}, "
            f"CASE {trim_ws('obito')} WHEN '1' THEN true WHEN '0' THEN false END AS obito, "
            f"CASE WHEN ({age}) BETWEEN 0 AND 120 THEN ({age}) END AS idade, "
            f"{onset} AS dt_inicio_sintomas, "
            f"nullif({fold('genero')}, '') AS genero, "
            f"nullif({fold('diagnostico_covid19')}, '') AS diagnostico_covid19, "
            f"CASE WHEN {mun} NOT IN ('', 'IGNORADO') THEN {mun} END AS municipio, "
            f"outros_fatores_de_risco FROM case_records")


def distinct_typed_cases() -> str:
    """Typed case rows, one per delivered line."""
    return typed_cases().replace("FROM case_records", "FROM (SELECT DISTINCT * FROM case_records)")


def laboratories() -> str:
    """Capacity rows with a non-empty normalised laboratory name."""
    lab = normal_name("nm_laboratorio")
    return f"SELECT *, {lab} AS laboratorio FROM capacity_feed WHERE {lab} IS NOT NULL AND {lab} <> ''"
