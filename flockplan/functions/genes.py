"""Column expressions for gene arrays (``array<int>``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def genes_text(genes: str = "genes") -> Column:
    """Format genes as a comma-separated string. Strings don't sort numerically, so rank before converting."""
    return F.expr(f"array_join(CAST({genes} AS array<string>), ',')")


def narrow_genes_type(max_options: int) -> str:
    """Return the compact ``array<tinyint>`` type if every valid gene fits in it, else ``array<int>``."""
    return "array<tinyint>" if max_options <= 2**7 else "array<int>"


def mutated(
    genes: str, slot: str, decrement: str, lo: str = "lo", hi: str = "hi", step: int = 1
) -> Column:
    """Return ``genes`` with the gene at ``slot`` shifted by ``step`` and clamped to its bounds.

    The gene decreases if ``decrement`` is true and it is above its lower bound. Otherwise it increases,
    unless it is at its upper bound, in which case no child is produced and the result is null.
    """
    gene, low, high = (f"{values}[{slot}]" for values in (genes, lo, hi))

    def replace_gene(value: str) -> str:
        prefix = f"slice({genes}, 1, {slot})"
        suffix = f"slice({genes}, {slot} + 2, size({genes}))"
        return f"concat({prefix}, array(int({value})), {suffix})"

    return F.expr(
        f"""CASE WHEN {decrement} AND {gene} > {low} THEN {replace_gene(f"greatest({gene} - {step:d}L, {low})")}
                 WHEN {gene} < {high} THEN {replace_gene(f"least({gene} + {step:d}L, {high})")} END"""
    )


def spliced(head: str, tail: str, cut_point: str) -> Column:
    """Apply single-point crossover: take the first ``cut_point`` genes from ``head`` and the rest from ``tail``."""
    return F.expr(
        f"concat(slice({head}, 1, {cut_point}), slice({tail}, {cut_point} + 1, size({tail})))"
    )
