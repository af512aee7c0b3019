"""Codegen workarounds that keep very wide projections fast.

Whole-stage codegen emits one method per stage, and the JVM does not JIT-compile methods over 8,000
bytes. Both functions preserve the expression's value and only restructure the generated code.
"""


def isolate_subexpression(expr: str) -> str:
    """Repeat an expression so subexpression elimination evaluates it once, in its own method.

    Use for projections with a few long expressions.
    """
    return f"least({expr}, {expr})"


def exclude_from_whole_stage_codegen(expr: str) -> str:
    """Add a no-op lambda so the projection's code is generated separately, in small methods.

    Use for projections with dozens of short expressions.
    """
    return f"transform(array({expr}), same -> same)[0]"
