"""The arithmetic templates of a rule file, such as ``({column_name} / {max_value})``."""

from __future__ import annotations

import ast
from collections.abc import Mapping

from lanetrace.functions.literals import double, quote

COLUMN_PLACEHOLDER = "column_name"

_OPERATORS = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
    ast.Mod: "try_mod({}, {})",
    ast.UAdd: "{}",
    ast.USub: "(- {})",
}


def compile_formula(
    template: str, column: str, parameters: Mapping[str, object]
) -> str:
    """Compile ``template`` to a double-precision SQL expression over ``column``.

    A null input or zero divisor yields null. Rule files are edited by hand, so templates are never
    interpolated directly into SQL: anything other than arithmetic on numbers and placeholders
    raises ``ValueError``.
    """
    column_expr = f"double({quote(column)})"

    def render_number(value: object, description: str) -> str:
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise ValueError(f"{description} is not a number")
        return double(value)

    def render(node: ast.AST) -> str:
        match node:
            case ast.Set([ast.Name(name)]) if name == COLUMN_PLACEHOLDER:
                return column_expr
            case ast.Set([ast.Name(name)]):
                return render_number(parameters.get(name), f"parameter {name}")
            case ast.Constant(constant):
                return render_number(constant, repr(constant))
            case ast.BinOp(left, operator, right) if type(operator) in _OPERATORS:
                return _OPERATORS[type(operator)].format(render(left), render(right))
            case ast.UnaryOp(operator, operand) if type(operator) in _OPERATORS:
                return _OPERATORS[type(operator)].format(render(operand))
        raise ValueError(f"{ast.unparse(node)} is not arithmetic")

    try:
        result = render(ast.parse(" ".join(template.split()), mode="eval").body)
    except (SyntaxError, OverflowError, RecursionError) as error:
        raise ValueError(f"unreadable expression {template!r}") from error
    return f"IF({column_expr} IS NULL, NULL, {result})"
