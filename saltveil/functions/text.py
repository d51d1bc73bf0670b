"""String normalization and extraction for audits and matching. Hashing always uses the stored values as is."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that locale or Unicode rules cannot make distinct addresses equal."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Returns null if the result is empty."""
    return F.nullif(ascii_lower(F.trim(text)), F.lit(""))


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters from a phone number. Returns null if it has no digits."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def extract_nested_strings(value: Column, data_type: DataType) -> Column:
    """Collect all strings in a value into one non-null array, recursing into structs, arrays and maps."""
    empty_array = F.array().cast("array<string>")
    if isinstance(data_type, StringType):
        return F.array(value)
    if isinstance(data_type, StructType):
        return F.concat(
            empty_array,
            *[
                extract_nested_strings(value[field.name], field.dataType)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        nested = F.transform(
            value,
            lambda element: extract_nested_strings(element, data_type.elementType),
        )
        return F.coalesce(F.flatten(nested), empty_array)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return extract_nested_strings(F.map_entries(value), ArrayType(entry_type))
    return empty_array


def may_contain_strings(data_type: DataType) -> bool:
    return isinstance(data_type, StringType | StructType | ArrayType | MapType)
