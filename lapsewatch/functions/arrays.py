"""Column expressions for array literals, rule violation lists and group keys."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

GROUP_KEY_COL = "_group"


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a null-safe join key named `GROUP_KEY_COL`. `group_cols` may be empty."""
    return F.struct(F.lit(0).alias("_"), *group_cols).alias(GROUP_KEY_COL)


def constant_array(values: Sequence, element_type: DataType | str) -> Column:
    """Build an array literal that is sent to the JVM in one call and constant-folded by the optimiser.

    Pass structs as dicts. `F.lit` would make one call per element and cannot build structs.
    """
    array_type = (
        f"array<{element_type}>"
        if isinstance(element_type, str)
        else ArrayType(element_type)
    )
    return F.from_json(F.lit(json.dumps(list(values), default=str)), array_type)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions in input order, or an empty array (never null) if there are none."""
    names_or_blanks = F.array(
        *(
            F.when(condition, name).otherwise("")
            for name, condition in conditions.items()
        )
    )
    return F.array_remove(names_or_blanks, "")
