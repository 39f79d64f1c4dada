"""Model registry jobs: checking registered cards, reading them typed, writing cards of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import curves, outcomes
from riskscreen.session import work_dir
from riskscreen.sources.tables import read_table

CHECK_COLUMNS = ("card_id", "model_name", "threshold", "precision_floor", "valid", "error")


# Card checks in SQL: JSON object, required keys present, numeric fields as numbers or numeric text.
CHECK_CARDS_SQL = r"""
WITH c AS (
  SELECT card_id, card_json,
         coalesce(json_valid(card_json) AND json_type(card_json) = 'OBJECT', false) AS is_object
  FROM model_cards
), k AS (
  SELECT *,
    CASE WHEN is_object THEN list_filter(['model_name', 'precision_floor', 'threshold'],
                                         lambda x: json_extract(card_json, '$.' || x) IS NULL) END AS absent,
    CASE WHEN is_object THEN
      CASE WHEN json_type(card_json, '$.threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(card_json, '$.threshold')::DOUBLE
           WHEN json_type(card_json, '$.threshold') = 'VARCHAR'
                AND regexp_matches(json_extract_string(card_json, '$.threshold'),
                                   '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN trim(json_extract_string(card_json, '$.threshold'), ' \t\n\r')::DOUBLE END END AS threshold,
    CASE WHEN is_object THEN
      CASE WHEN json_type(card_json, '$.precision_floor') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(card_json, '$.precision_floor')::DOUBLE
           WHEN json_type(card_json, '$.precision_floor') = 'VARCHAR'
                AND regexp_matches(json_extract_string(card_json, '$.precision_floor'),
                                   '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN trim(json_extract_string(card_json, '$.precision_floor'), ' \t\n\r')::DOUBLE END END AS precision_floor,
    CASE WHEN is_object THEN json_extract_string(card_json, '$.model_name') END AS model_name
  FROM c
), e AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'unparseable'
         WHEN len(absent) > 0 THEN 'missing keys: ' || array_to_string(absent, ', ')
         WHEN threshold IS NULL OR precision_floor IS NULL THEN 'invalid numeric values' END AS error
  FROM k
)
"""

REGISTER_MODEL_CARDS_SQL = CHECK_CARDS_SQL + """SELECT card_id, model_name, threshold, precision_floor,
  error IS NULL AS valid, error FROM e"""

MODEL_CARD_READ_SQL = CHECK_CARDS_SQL + """SELECT card_id, model_name, threshold, precision_floor,
  json_extract_string(card_json, '$.model_type') AS model_type,
  json_extract_string(card_json, '$.selection_metric') AS selection_metric,
  json_extract_string(card_json, '$.intended_use') AS intended_use,
  CASE WHEN json_type(card_json, '$.training_data.rows') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN json_extract(card_json, '$.training_data.rows')::BIGINT END AS training_rows,
  CASE WHEN json_type(card_json, '$.training_data.positive_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN json_extract(card_json, '$.training_data.positive_rate')::DOUBLE END AS training_positive_rate,
  CASE WHEN json_type(card_json, '$.limitations') = 'ARRAY'
       THEN json_extract_string(card_json, '$.limitations[*]') END AS limitations
FROM e WHERE error IS NULL"""
