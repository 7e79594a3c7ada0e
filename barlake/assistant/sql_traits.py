"""Extract the statement properties that the policy checks, using only keywords and parentheses.

All input must be masked with `sql_text.mask_statement`, so that literals and comments can't be mistaken for syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.assistant.sql_text import QUOTED_NAME
from barlake.operators.columns import with_columns_evaluated_once

_IDENTIFIER_CHAR = r"[\p{L}\p{M}\p{N}_$]"
_WORD = rf"{_IDENTIFIER_CHAR}++"
_IDENTIFIER_PART = rf"(?:{_WORD}|{QUOTED_NAME})"

_TOKEN = "|".join(
    [
        r"is\s++(?:not\s++)?distinct\s++from\b",  # a comparison operator, not a FROM clause
        rf"{_IDENTIFIER_PART}(?:\s*+\.\s*+{_IDENTIFIER_PART})*+",  # a keyword or an optionally qualified identifier
        r"'(?:\s*+,\s*+')*+",  # a masked literal, or a list of them
        r'\[[^\[\]()"]*+\]',  # an array, whose commas are not table separators
        r"[(),]",
    ]
)

_QUERY_KEYWORDS = ["select", "with", "values", "update", "delete"]
_POST_FROM_KEYWORDS = "where group having window order limit offset fetch for union except intersect returning".split()
_TABLE_PREFIXES = ["lateral", "only"]

# Parser contexts: a token's position within its enclosing parentheses.
_IN_EXPRESSION = "e"
_IN_QUERY = "q"
_BEFORE_TABLE = "t"
_AFTER_TABLE = "f"
# Parser contexts within a list of CTE definitions. These letters are uppercase under WITH RECURSIVE.
_BEFORE_NAME = "w"
_AFTER_NAME = "n"
_BEFORE_BODY = "b"
_AFTER_BODY = "d"


def with_traits(masked_statements: DataFrame) -> DataFrame:
    """Parse `code` and add `is_balanced`, `is_one_select`, the referenced `tables`, `row_limit` and `selects_star`."""
    syntax = F.regexp_replace("code", QUOTED_NAME, " name ")
    parsed = masked_statements.withColumns(
        {"syntax": syntax, "nesting": _parse_nesting(F.col("code"))}
    )
    return with_columns_evaluated_once(
        parsed,
        is_balanced=F.length("nesting.places") == 1,
        is_one_select=_is_single_select(F.col("syntax")),
        tables=F.col("nesting.tables"),
        row_limit=_outer_limit(F.col("syntax"), F.col("nesting.outer_depth")),
        selects_star=_selects_star(F.col("syntax")),
    ).drop("syntax", "nesting")


def _is_single_select(masked_sql: Column) -> Column:
    """Return whether the statement is a single SELECT, optionally preceded by CTEs or enclosed in parentheses."""
    main_query_is_select = masked_sql.rlike(r"\)[\s(]*+select\b") & ~masked_sql.rlike(
        r"\)\s*+(?:insert|update|delete|merge)\s"
    )
    is_select = masked_sql.rlike(r"\A[\s(]*+select\b") | (
        masked_sql.rlike(r"\A[\s(]*+with\b") & main_query_is_select
    )
    return is_select & ~masked_sql.rlike(r";\s*+\S")


def _normalise_identifier(identifier: Column) -> Column:
    """Remove an identifier's quotes and any whitespace around its dots."""
    return F.regexp_replace(identifier, r'"|(?<!\s)\s*+(\.)\s*+', "$1")


def _outer_limit(masked_sql: Column, outer_depth: Column) -> Column:
    """Return the outer query's LIMIT if it is an integer literal, cast to double to avoid integer overflow."""
    after_limit = F.regexp_extract(masked_sql, r"(?s)\A.*(?<![.$])\blimit\b(.*)", 1)
    depth = F.regexp_count(after_limit, F.lit(r"\)")) - F.regexp_count(
        after_limit, F.lit(r"\(")
    )
    limit_text = F.regexp_extract(
        after_limit, r"\A\s*+([+-]?\s*+\d++)(?:\s++offset\b|[\s);]*+\z)", 1
    )
    return F.when(
        depth == outer_depth, F.regexp_replace(limit_text, r"\s", "").try_cast("double")
    )


def _selects_star(masked_sql: Column) -> Column:
    """Return whether * or alias.* is selected anywhere, ignoring COUNT(*) and multiplication."""
    without_count_star = F.regexp_replace(
        masked_sql, r"\bcount\s*+\([^()*]*+\*\s*+\)", "count"
    )
    alias_pattern = rf"(?<!{_IDENTIFIER_CHAR})(?!\d){_WORD}\s*+\."
    return without_count_star.rlike(
        rf"(?:\b(?:select|distinct|all)|,|{alias_pattern})\s*+\*|\*\s*+(?:,|from\b)"
    )


def _parse_nesting(masked_sql: Column) -> Column:
    """Parse the tokens in a single pass, tracking parenthesis depth, and return the final parser state."""
    empty_cte_names = F.array().cast(
        "array<struct<name: string, depth: int, is_visible: boolean>>"
    )
    initial_state = _make_parser_state(
        F.lit(_IN_EXPRESSION),
        empty_cte_names,
        F.array().cast("array<string>"),
        F.lit(None).cast("int"),
    )
    return F.aggregate(
        F.regexp_extract_all(masked_sql, F.lit(_TOKEN), 0),
        initial_state,
        _advance_parser,
    )


def _make_parser_state(
    context_stack: Column, cte_names: Column, tables: Column, outer_depth: Column
) -> Column:
    """Build the parser state struct.

    `places` is the context stack: one letter per open parenthesis, innermost first, plus one for the statement. It
    stays empty after an unmatched closing parenthesis. `own_names` holds the CTE names from enclosing WITH clauses, and
    `tables` all other table references. `outer_depth` is the number of parentheses enclosing the whole main query.
    """
    return F.struct(
        context_stack.alias("places"),
        cte_names.alias("own_names"),
        tables.alias("tables"),
        outer_depth.alias("outer_depth"),
    )


def _advance_parser(state: Column, token: Column) -> Column:
    context_stack, cte_names, tables, outer_depth = (
        state[field] for field in ("places", "own_names", "tables", "outer_depth")
    )
    identifier = _normalise_identifier(token)
    depth = F.octet_length(context_stack) - 1
    is_identifier = token.rlike(
        rf'\A(?![\d.\s]++\z)(?:{_IDENTIFIER_CHAR}|")'
    ) & ~token.isin(_QUERY_KEYWORDS + _TABLE_PREFIXES)
    is_cte = F.exists(
        cte_names,
        lambda cte: cte["is_visible"]
        & (cte["name"] == identifier)
        & ~identifier.contains("."),
    )
    is_table = context_stack.startswith(_BEFORE_TABLE) & is_identifier & ~is_cte
    opens_main_query = (
        (token == "(")
        & _in_context(context_stack, _AFTER_BODY)
        & (depth == outer_depth)
    )
    return _make_parser_state(
        _next_context_stack(context_stack, token),
        _next_cte_names(cte_names, context_stack, token),
        F.when(is_table, F.array_union(tables, F.array(identifier))).otherwise(tables),
        F.when(~token.isin("(", ")"), F.least(outer_depth, depth)).when(
            ~opens_main_query, outer_depth
        ),
    )


def _in_context(context_stack: Column, context: str) -> Column:
    return context_stack.startswith(context) | context_stack.startswith(context.upper())


def _is_recursive(context_stack: Column) -> Column:
    return F.ascii(context_stack) < ord("a")


def _next_cte_names(cte_names: Column, context_stack: Column, token: Column) -> Column:
    """Update the CTE names in scope after `token`.

    A CTE shadows a table from the end of its body (immediately, if recursive) until the enclosing parentheses close.
    """
    depth = F.octet_length(context_stack)
    parent_stack = F.substr(context_stack, F.lit(2))

    def update_visibility(cte: Column) -> Column:
        ends_body = (cte["depth"] == depth - 1) & _in_context(parent_stack, _AFTER_BODY)
        return cte.withField("is_visible", cte["is_visible"] | ends_body)

    new_cte = F.struct(
        _normalise_identifier(token).alias("name"),
        depth.alias("depth"),
        _is_recursive(context_stack).alias("is_visible"),
    )
    return (
        F.when(
            token == ")",
            F.transform(
                F.filter(cte_names, lambda cte: cte["depth"] < depth), update_visibility
            ),
        )
        .when(
            _in_context(context_stack, _BEFORE_NAME) & (token != "recursive"),
            F.array_append(cte_names, new_cte),
        )
        .otherwise(cte_names)
    )


def _next_context_stack(context_stack: Column, token: Column) -> Column:
    parent_stack = F.substr(context_stack, F.lit(2))
    before_table = context_stack.startswith(_BEFORE_TABLE)
    after_table = context_stack.startswith(_AFTER_TABLE)

    def set_context(context: str) -> Column:
        return F.concat(F.lit(context), parent_stack)

    def set_cte_context(context: str) -> Column:
        return F.when(
            _is_recursive(context_stack), set_context(context.upper())
        ).otherwise(set_context(context))

    # No table follows a FROM inside an expression, as in EXTRACT(year FROM date), or a comma outside a FROM clause.
    introduces_table = (
        token.isin("join", "table")
        | ((token == "from") & ~context_stack.startswith(_IN_EXPRESSION))
        | ((token == ",") & after_table)
    )
    pushed_stack = (
        F.when(before_table, set_context(_BEFORE_TABLE + _AFTER_TABLE))
        .when(
            _in_context(context_stack, _BEFORE_BODY),
            F.concat(F.lit(_IN_EXPRESSION), set_cte_context(_AFTER_BODY)),
        )
        .otherwise(F.concat(F.lit(_IN_EXPRESSION), context_stack))
    )
    return (
        F.when((token == ")") | (context_stack == ""), parent_stack)
        .when(token == "(", pushed_stack)
        .when(token == "with", set_context(_BEFORE_NAME))
        .when(
            token.isin(_QUERY_KEYWORDS)
            | (after_table & token.isin(_POST_FROM_KEYWORDS)),
            set_context(_IN_QUERY),
        )
        .when(introduces_table, set_context(_BEFORE_TABLE))
        .when(before_table & ~token.isin(_TABLE_PREFIXES), set_context(_AFTER_TABLE))
        .when(
            (token == "recursive") & context_stack.startswith(_BEFORE_NAME),
            set_context(_BEFORE_NAME.upper()),
        )
        .when(_in_context(context_stack, _BEFORE_NAME), set_cte_context(_AFTER_NAME))
        .when(
            (token == "as") & _in_context(context_stack, _AFTER_NAME),
            set_cte_context(_BEFORE_BODY),
        )
        .when(
            (token == ",") & _in_context(context_stack, _AFTER_BODY),
            set_cte_context(_BEFORE_NAME),
        )
        .otherwise(context_stack)
    )
