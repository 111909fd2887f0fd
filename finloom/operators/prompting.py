"""Extract structured output using a caller-supplied language model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from finloom.functions.columns import evaluate_once
from finloom.functions.json_objects import parse_object, typed_member
from finloom.functions.models import TextModel, generate


def extract_columns_with_model(
    rows: DataFrame, prompt: Column, model: TextModel, column_types: Mapping[str, str]
) -> DataFrame:
    """Populate the columns in ``column_types`` from the model's JSON response for each row.

    Text around the JSON object is ignored, since models often add a code fence or preamble. Missing or
    wrongly typed fields are null. If the response cannot be parsed, all fields are null.
    """
    parsed_response = parse_object(
        regexp_extract("_reply", r"(?s)\{.*\}", 0), column_types
    )
    responses = rows.withColumn("_reply", generate(prompt, model)).withColumn(
        "_answer", evaluate_once(parsed_response)
    )
    extracted_cols = {
        name: typed_member(col("_answer")[name], data_type)
        for name, data_type in column_types.items()
    }
    return responses.withColumns(extracted_cols).drop("_reply", "_answer")
