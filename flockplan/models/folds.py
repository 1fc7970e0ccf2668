"""Cross-validation: model ``k`` trains on every fold except ``k``, and model ``ALL_FOLDS`` trains on all folds."""

FOLDS = 5
ALL_FOLDS = -1

# Explode each row into one row per model that trains on its fold.
EXPLODE_TRAINING_MODELS_SQL = (
    f"explode(array_remove(sequence({ALL_FOLDS}, {FOLDS - 1}), fold)) AS model"
)


def fold_id_sql(id_column: str) -> str:
    """Return a SQL expression that assigns each row a ``fold`` based on its id."""
    return f"int(pmod({id_column}, {FOLDS})) AS fold"
