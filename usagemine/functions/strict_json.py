"""Reading text that must be exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemine.sources.schemas import STRICT_JSON


def one_json_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct of ``schema``, or null unless it is exactly one JSON object.

    Spark's parser stops behind the first object it finds.  So the text is parsed as a
    member of an outer object, whose last member is only reached if the text is whole,
    and it must count as one element of an array, which rules out further members.
    """
    outer = T.StructType([T.StructField("whole", schema), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"whole":'), text, F.lit(',"end":1}')), outer, STRICT_JSON)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(is_object & single, F.get(F.filter(F.array(parsed), lambda p: p["end"] == 1), F.lit(0))["whole"])
