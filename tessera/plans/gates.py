"""The release test: what must be free of findings before a release goes out.

Gates: overlapping identifier ranges; classes that can't have members or turn out
equal without an axiom saying so; the graph checks; quality findings at level
ERROR; and terms used without a declaration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.fixpoint import cut
from tessera.operators import checks as V
from tessera.operators import inference as INF
from tessera.operators.hierarchy import closure_to, named_subclass_edges
from tessera.operators.quality import quality_report
from tessera.operators.ranges import overlapping_ranges
from tessera.operators.reasoning import unsatisfiable_classes
from tessera.sources.sinks import read_written, write_table


def _tagged(problem: str, findings: DataFrame) -> DataFrame:
    """``problem, finding``: each row of ``findings`` as JSON."""
    return findings.select(F.lit(problem).alias("problem"), F.to_json(F.struct("*")).alias("finding"))


def gate_findings(ax: DataFrame, id_range: DataFrame) -> dict[str, DataFrame]:
    """``problem, finding`` rows of each gate, over stored axioms and the identifier ranges."""
    edges = named_subclass_edges(ax)
    disjoint = ax.filter("kind = 'disjoint'").select(F.explode("expr_terms").alias("node"))
    # Conflicts start below disjoint classes and spread along single links, so no other pairs are needed.
    closure = closure_to(edges, disjoint).unionByName(
        edges.select(F.col("child").alias("descendant"), F.col("parent").alias("ancestor")))
    unsatisfiable = _tagged("unsatisfiable_class", unsatisfiable_classes(ax, cut(closure.distinct())))
    equal = _tagged("implied_equivalence", INF.implied_equivalences(ax, INF.below(INF.deciding_axioms(ax))))
    checks = [_tagged(name, check(ax)) for name, check in V.ENABLED_CHECKS.items()]
    errors = quality_report(ax)["findings"].filter("level = 'ERROR'")
    return {
        "id_ranges": _tagged("overlap", overlapping_ranges(id_range)),
        "coherence": unsatisfiable.unionByName(equal),
        "checks": reduce(DataFrame.unionByName, checks),
        "quality": _tagged("error", errors),
        "profile": _tagged("declaration", V.declaration_errors(ax)),
    }


def gate_summary(findings: dict[str, DataFrame]) -> DataFrame:
    """``check, n, passed``: one row per gate, also for gates without findings."""
    some = next(iter(findings.values()))
    return V.check_summary(some, {name: lambda _, rows=rows: rows for name, rows in findings.items()})


def require_gates(ax: DataFrame, id_range: DataFrame, out_dir: str) -> DataFrame:
    """Write each gate's findings to ``out_dir/<gate>``; raise ``CheckFailed`` if there are any.

    All reports are written before a failure is raised. Returns the summary.
    """
    written = {}
    for name, rows in gate_findings(ax, id_range).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(rows, path)
        written[name] = read_written(rows.sparkSession, path)
    summary = gate_summary(written)
    V.assert_passed(summary)
    return summary
