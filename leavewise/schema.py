"""Column roles of a labelled customer table.

Every operator takes a :class:`FeatureSchema` so that the churn column names
are only a preset; any table with a 0/1 label can be described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSchema:
    target: str = "Exited"
    drop_cols: tuple[str, ...] = ("RowNumber", "CustomerId", "Surname")
    categorical_cols: tuple[str, ...] = ("Geography", "Gender")
    numeric_cols: tuple[str, ...] = (
        "CreditScore",
        "Age",
        "Tenure",
        "Balance",
        "NumOfProducts",
        "HasCrCard",
        "IsActiveMember",
        "EstimatedSalary",
    )
    key: str = "CustomerId"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def feature_cols(self) -> tuple[str, ...]:
        return tuple(self.numeric_cols) + tuple(self.categorical_cols)

    def roles(self) -> list[tuple[str, str]]:
        """(column, role) pairs in manifest order: target, drop, categorical, numeric."""
        out = [(self.target, "target")]
        out += [(c, "drop") for c in self.drop_cols]
        out += [(c, "categorical") for c in self.categorical_cols]
        out += [(c, "numeric") for c in self.numeric_cols]
        return out


CHURN = FeatureSchema()

# The 14 columns of the training extract, in the order the extract lists them.
TRAINING_COLUMNS = (
    "RowNumber",
    "CustomerId",
    "Surname",
    "CreditScore",
    "Geography",
    "Gender",
    "Age",
    "Tenure",
    "Balance",
    "NumOfProducts",
    "HasCrCard",
    "IsActiveMember",
    "EstimatedSalary",
    "Exited",
)

# Spark types of the training extract's columns.
TRAINING_TYPES = {
    "RowNumber": "bigint",
    "CustomerId": "bigint",
    "Surname": "string",
    "CreditScore": "bigint",
    "Geography": "string",
    "Gender": "string",
    "Age": "bigint",
    "Tenure": "bigint",
    "Balance": "double",
    "NumOfProducts": "int",
    "HasCrCard": "int",
    "IsActiveMember": "bigint",
    "EstimatedSalary": "double",
    "Exited": "int",
}

# Model names in their fixed preference order for tie-breaking.
MODEL_ORDER = ("logreg", "random_forest", "hgb", "hgb_challenger")
