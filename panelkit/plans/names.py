"""Municipality names and series from stored web-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import collapse_blanks, fold_text, safe_long, unicode_normalize
from panelkit.plans import study as S
from panelkit.sources.json_docs import first_series, is_json, parse_response
from panelkit.sources.sinks import read_written, write_table
from panelkit.sources.storage import run_folder
from panelkit.sources.tables import read_source

NAMES_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("nome", T.StringType())])


def flatten_names(responses: DataFrame) -> DataFrame:
    """One (id, nome) row per series item of the first result of the first variable.

    Nothing is trimmed or deduplicated; empty, malformed or truncated bodies
    give no rows.
    """
    items = responses.select(F.explode(first_series(parse_response(F.col("corpo")))).alias("_item"))
    return items.select(F.col("_item.localidade.id").alias("id"), F.col("_item.localidade.nome").alias("nome"))


def name_directory_from_json(spark: SparkSession, root: str, raw_folder: str | None = None) -> DataFrame:
    """Write the flattened names as CSV ``API_names`` under the raw folder and read them back."""
    raw_folder = raw_folder or f"{run_folder(spark, 'api_names')}/raw"
    path = write_table(flatten_names(read_source(spark, root, S.RESPONSES)), f"{raw_folder}/API_names.csv", "csv")
    return read_written(spark, path, "csv", NAMES_SCHEMA)


def api_population_series(spark: SparkSession, root: str) -> DataFrame:
    """Municipality, year and population from the first series of each response.

    Value texts that are not plain integers ('-', '...', '', '12.7') give NULL.
    """
    responses = read_source(spark, root, S.RESPONSES)
    items = responses.select(F.explode(first_series(parse_response(F.col("corpo")))).alias("_item"))
    points = items.select(
        F.col("_item.localidade.id").alias("id"),
        F.col("_item.localidade.nome").alias("nome"),
        F.explode(F.col("_item.serie")).alias("_year", "_value"),
    )
    return points.select(
        "id",
        "nome",
        safe_long(F.col("_year"), T.StringType()).alias("ano"),
        safe_long(F.col("_value"), T.StringType()).alias("populacao"),
    )


def json_series_flatten_all(spark: SparkSession, root: str) -> DataFrame:
    """Every series item of every result of every variable, with 0-based positions."""
    responses = read_source(spark, root, S.RESPONSES)
    variables = responses.select(
        "id_resposta", F.posexplode(parse_response(F.col("corpo"))).alias("variable_pos", "_var")
    )
    results = variables.select(
        "id_resposta",
        "variable_pos",
        F.col("_var.id").alias("variavel_id"),
        F.posexplode(F.col("_var.resultados")).alias("result_pos", "_res"),
    )
    items = results.select(
        "id_resposta", "variable_pos", "result_pos", "variavel_id", F.explode(F.col("_res.series")).alias("_item")
    )
    return items.select(
        "id_resposta",
        F.col("variable_pos").cast("int"),
        F.col("result_pos").cast("int"),
        "variavel_id",
        F.col("_item.localidade.id").alias("localidade_id"),
        F.col("_item.localidade.nome").alias("localidade_nome"),
    )


def _normalised(c):
    return F.lower(collapse_blanks(unicode_normalize(c, "NFC")))


def name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare response names (state suffix removed) with directory names per municipality id."""
    names = flatten_names(read_source(spark, root, S.RESPONSES)).distinct()
    api = names.select("id", F.regexp_replace("nome", r" - \p{L}{2}$", "").alias("api_nome")).distinct()
    directory = read_source(spark, root, S.DIRECTORY).select(
        F.col("id_municipio").alias("_dir_id"), F.col("nome").alias("dir_nome"), F.lit(True).alias("_found")
    )
    joined = api.join(directory, api["id"] == directory["_dir_id"], "left")
    status = (
        F.when(F.col("_found").isNull() | F.col("dir_nome").isNull(), F.lit("missing"))
        .when(F.col("dir_nome") == F.col("api_nome"), F.lit("equal"))
        .when(_normalised(F.col("dir_nome")) == _normalised(F.col("api_nome")), F.lit("equal_normalised"))
        .otherwise(F.lit("different"))
    )
    return joined.select("id", "api_nome", "dir_nome", status.alias("status"))


STATE_SUFFIX = r"(?s)^(.*) - ([A-Z]{2})\z"


def link_names(names: DataFrame, directory: DataFrame) -> DataFrame:
    """Find the municipality behind each distinct text of the form ``name - XX``, where XX is its state.

    Names are compared without regard to case, diacritics and surplus blanks.  Ambiguous
    names are counted in ``candidates``, never guessed: ``id_municipio`` is given
    only for a single candidate.  A text of another form has no state and no
    candidates.  NULL texts are left out; NULL directory names match nothing.
    """
    texts = names.select("nome").where(F.col("nome").isNotNull()).distinct().select(
        "nome",
        F.when(F.col("nome").rlike(STATE_SUFFIX), F.regexp_extract("nome", STATE_SUFFIX, 2)).alias("sigla_uf"),
        fold_text(F.regexp_extract("nome", STATE_SUFFIX, 1)).alias("_name"),
    )
    known = directory.where(F.col("nome").isNotNull()).select("id_municipio", "sigla_uf", fold_text("nome").alias("_name"))
    known = known.groupBy("sigla_uf", "_name").agg(F.count(F.lit(1)).alias("n"), F.min("id_municipio").alias("id_municipio"))
    return texts.join(known, ["sigla_uf", "_name"], "left").select(
        "nome", "sigla_uf", F.coalesce("n", F.lit(0)).alias("candidates"), F.when(F.col("n") == 1, F.col("id_municipio")).alias("id_municipio")
    )


def name_to_id_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Municipality ids for the names of the stored responses, found by name and state alone."""
    return link_names(flatten_names(read_source(spark, root, S.RESPONSES)), read_source(spark, root, S.DIRECTORY))


DOCUMENT_STATUS = ("malformed", "empty", "no_series", "ok")


def document_status(responses: DataFrame) -> DataFrame:
    """Status, first-series size and distinct ids of every stored response."""
    parsed = parse_response(F.col("corpo"))
    series = first_series(parsed)
    status = (
        F.when(~is_json(F.col("corpo")), F.lit("malformed"))
        .when(F.size(parsed) == 0, F.lit("empty"))
        .when(series.isNull(), F.lit("no_series"))
        .otherwise(F.lit("ok"))
    )
    ids = F.filter(series.getField("localidade").getField("id"), lambda x: x.isNotNull())
    return responses.select(
        "id_resposta",
        "consulta",
        "corpo",
        status.alias("status"),
        F.when(status == "ok", F.size(series)).otherwise(F.lit(0)).cast("bigint").alias("n_items"),
        F.when(status == "ok", F.size(F.array_distinct(ids))).otherwise(F.lit(0)).cast("bigint").alias("n_ids"),
    )


def api_document_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Classify every stored response; write the unusable ones whole to a quarantine table."""
    quarantine = quarantine or f"{run_folder(spark, 'api_quarantine')}/respostas_quarentena.parquet"
    checked = document_status(read_source(spark, root, S.RESPONSES))
    write_table(checked.filter(F.col("status") != "ok").drop("n_items", "n_ids"), quarantine)
    return checked.select("id_resposta", "consulta", "status", "n_items", "n_ids")
