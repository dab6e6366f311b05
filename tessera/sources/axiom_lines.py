"""Load vocabulary files given as functional-syntax lines, one axiom per line.

Input is a table ``(source string, line_no long, text string)``: one row per
line of each vocabulary file, ``source`` naming the file. Output is the
``axioms`` table that every graph report, check and hierarchy job reads:

    source, line_no, kind, subject, predicate, object, object_kind,
    datatype, lang, conjuncts, expr_terms, restrictions, annotations, obo

``kind`` is one of ``ontology``, ``ontology_annotation``, ``declaration``,
``annotation``, ``subclass``, ``equivalent``, ``domain``, ``subproperty``,
``disjoint`` or ``other``. All names are full IRIs, resolved through the
``Prefix`` lines of the same source (falling back to the well-known
prefixes in :mod:`tessera.config`).

Per kind:

* ``declaration``: ``predicate`` is the entity type (``Class``,
  ``ObjectProperty``, ``AnnotationProperty``, ``NamedIndividual``...),
  ``subject`` the entity.
* ``annotation``: ``subject predicate object``; ``object_kind`` is ``iri``
  or ``literal``, literals carry ``datatype`` (null when untyped) and
  ``lang``. ``annotations`` holds the nested axiom annotations.
* ``subclass`` / ``equivalent``: ``subject`` is the class on the left. A
  named right side is ``object`` with ``object_kind='iri'``; an
  existential restriction has ``predicate`` = property and ``object`` =
  filler with ``object_kind='some'``; an intersection has
  ``object_kind='intersection'`` and ``conjuncts``, an array of
  ``struct(property, filler)`` with a null property for named conjuncts.
  ``expr_terms`` lists every class name inside the right side, at any
  depth, and ``restrictions`` every restriction as ``struct(type, property)``.
  Other class expressions have ``object_kind='expression'``; an intersection
  among them keeps its simple conjuncts beside the compound ones.
* ``domain``: ``subject`` property, ``object`` domain class.
* ``subproperty``: ``subject`` sub-property, ``object`` super-property, of
  object or annotation properties.
* ``equivalent`` axioms of several classes give a row for each class and the next.
* ``other``: ``subject`` is the first argument, if it is a name. Axioms about compound
  expressions (a compound subclass or domain, a property chain) are among them.
* ``disjoint``: one row per ordered pair is not produced; ``subject`` and
  ``object`` are the first two classes and ``expr_terms`` all of them.

Comment lines, blank lines, closing brackets, ``Prefix`` lines, lines
delivered twice and lines that are not a complete axiom are not axioms;
malformed lines are returned by :func:`rejected_lines`.

Everything is built from native column expressions, so parsing is a
narrow, per-line map that scales with the number of lines; the only
shuffles are the duplicate-line removal and the prefix join, whose small
side (one row per source) is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import config
from tessera.functions.joins import checked_broadcast

# Regular-expression building blocks (Java syntax).
# An IRI may be badly formed and hold blanks; quality rules report it.
TERM = r'(?:<[^<>]*>|[^\s()"<>]+)'
LITERAL = r'"[^"\\]*(?:\\.[^"\\]*)*"(?:\^\^(?:<[^<>\s]*>|[^\s()"<>]+)|@[A-Za-z][A-Za-z0-9-]*)?'
VALUE = rf"(?:{LITERAL}|{TERM})"
NESTED_ANNOTATION = rf"Annotation\(\s*{TERM}\s+{VALUE}\s*\)"
SOME = rf"ObjectSomeValuesFrom\(\s*({TERM})\s+({TERM})\s*\)"
ITEM = rf"ObjectSomeValuesFrom\(\s*{TERM}\s+{TERM}\s*\)|{TERM}"

AXIOM_KEYWORDS = {
    "Declaration": "declaration",
    "AnnotationAssertion": "annotation",
    "SubClassOf": "subclass",
    "EquivalentClasses": "equivalent",
    "ObjectPropertyDomain": "domain",
    "SubObjectPropertyOf": "subproperty",
    "SubAnnotationPropertyOf": "subproperty",
    "DisjointClasses": "disjoint",
}

RESTRICTION = rf"(Object(?:Some|All)ValuesFrom|ObjectHas(?:Value|Self))\(\s*({TERM})"

CONJUNCT = T.StructType(
    [T.StructField("property", T.StringType()), T.StructField("filler", T.StringType())]
)
NESTED = T.StructType(
    [
        T.StructField("predicate", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_kind", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)


def _q(pattern: str) -> str:
    """A regular expression as a raw SQL string literal."""
    if "'" in pattern:
        raise ValueError("pattern may not contain a single quote")
    return f"r'{pattern}'"


def _mask_literals(col: str) -> str:
    return f"""regexp_replace({col}, {_q(_QUOTED)}, '""')"""


def direct_parts(col: str) -> str:
    """SQL for the simple direct parts of the intersection or union in ``col``.

    Names stay as they are and an existential restriction of a named class
    becomes ``"property class"``, in quotes. Compound parts are removed from
    the inside out, so everything left stands directly in the expression.
    """
    inner = f"regexp_extract({_mask_literals(col)}, {_q(_GROUP)}, 1)"
    marked = f"""regexp_replace({inner}, {_q(SOME)}, '"$1 $2"')"""
    depth = f"length({col}) - length(replace({col}, '('))"
    flat = f"aggregate(sequence(0, {depth}), {marked}, (acc, i) -> regexp_replace(acc, {_q(_INNERMOST)}, ' '))"
    return f"regexp_extract_all({flat}, {_q(_PART)}, 0)"


def _balanced(col: str) -> str:
    m = _mask_literals(col)
    return f"(length({m}) - length(replace({m}, '('))) = (length({m}) - length(replace({m}, ')')))"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (source, text), keeping the first line number."""
    return lines.groupBy("source", "text").agg(F.min("line_no").alias("line_no"))


def prefix_table(lines: DataFrame) -> DataFrame:
    """``(source, name, base)`` from the ``Prefix(name:=<base>)`` lines."""
    pattern = r"^\s*Prefix\(\s*([A-Za-z0-9_.-]*):=\s*<([^<>\s]*)>\s*\)\s*$"
    return (
        lines.filter(F.col("text").rlike(pattern))
        .select(
            "source",
            F.regexp_extract("text", pattern, 1).alias("name"),
            F.regexp_extract("text", pattern, 2).alias("base"),
        )
        .dropDuplicates(["source", "name"])
    )


def source_prefix_maps(lines: DataFrame, max_sources: int) -> DataFrame:
    """One row per source with its declared prefixes as a map."""
    prefixes = prefix_table(lines)
    sources = lines.select("source").distinct()
    maps = sources.join(
        prefixes.groupBy("source").agg(
            F.map_from_entries(F.collect_list(F.struct("name", "base"))).alias("declared")
        ),
        "source",
        "left",
    )
    return checked_broadcast(maps, max_sources)


def _defaults_sql() -> str:
    items = ", ".join(f"'{k}', '{v}'" for k, v in config.DEFAULT_PREFIXES.items())
    return f"map({items})"


def _resolve(tok: str) -> str:
    """SQL resolving a name token (``<iri>`` or ``prefix:local``) to a full IRI."""
    name = f"substring_index({tok}, ':', 1)"
    return (
        f"(CASE WHEN {tok} IS NULL OR {tok} = '' THEN CAST(NULL AS STRING) "
        f"WHEN startswith({tok}, '<') THEN regexp_extract({tok}, {_q('^<(.*)>$')}, 1) "
        f"WHEN startswith({tok}, '_:') THEN {tok} "
        f"WHEN contains({tok}, ':') THEN concat(coalesce(try_element_at(declared, {name}), "
        f"try_element_at({_defaults_sql()}, {name})), substring({tok}, instr({tok}, ':') + 1)) END)"
    )


_GROUP = r"^Object(?:Intersection|Union)Of\((.*)\)$"
_INNERMOST = r"[A-Za-z]+\([^()]*\)"
_PART = rf'"{TERM} {TERM}"|{TERM}'
_LEXICAL = r'^"([^"\\]*(?:\\.[^"\\]*)*)"'
_ESCAPED = r"\\(.)"
_DATATYPE_TOKEN = r'"\^\^(\S+)$'
_LANG_TAG = r'"@([A-Za-z][A-Za-z0-9-]*)$'
_QUOTED = r'"[^"\\]*(?:\\.[^"\\]*)*"'


def _lexical(v: str) -> str:
    return f"regexp_replace(regexp_extract({v}, {_q(_LEXICAL)}, 1), {_q(_ESCAPED)}, '$1')"


def _value_sql(v: str) -> dict[str, str]:
    """SQL for (object, object_kind, datatype, lang) of a value token."""
    lit = f"startswith({v}, '\"')"
    dtype_tok = f"regexp_extract({v}, {_q(_DATATYPE_TOKEN)}, 1)"
    lang = f"regexp_extract({v}, {_q(_LANG_TAG)}, 1)"
    return {
        "object": f"(CASE WHEN {lit} THEN {_lexical(v)} ELSE {_resolve(v)} END)",
        "object_kind": (
            f"(CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) WHEN {lit} THEN 'literal' "
            f"WHEN startswith({v}, '_:') THEN 'bnode' ELSE 'iri' END)"
        ),
        "datatype": f"(CASE WHEN {lit} AND {dtype_tok} != '' THEN {_resolve(dtype_tok)} END)",
        "lang": f"(CASE WHEN {lit} AND {lang} != '' THEN {lang} END)",
    }


def _nested_sql(col: str) -> str:
    """SQL for the array of nested annotations found in ``col``."""
    pattern = _q(rf"Annotation\(\s*({TERM})\s+({VALUE})\s*\)")
    vs = _value_sql("x.v")
    one = (
        f"named_struct('predicate', {_resolve('x.p')}, 'object', {vs['object']}, "
        f"'object_kind', {vs['object_kind']}, 'datatype', {vs['datatype']}, 'lang', {vs['lang']})"
    )
    zipped = (
        f"arrays_zip(regexp_extract_all({col}, {pattern}, 1), regexp_extract_all({col}, {pattern}, 2))"
    )
    return (
        f"(CASE WHEN {col} = '' THEN CAST(array() AS array<{NESTED.simpleString()}>) ELSE "
        f"transform(transform({zipped}, z -> named_struct('p', z['0'], 'v', z['1'])), x -> {one}) END)"
    )


# Patterns over the body of an axiom (inside its outer brackets, after any
# leading axiom annotations).
_HEAD = r"^\s*([A-Za-z]+)\((.*)\)\s*$"
_LEAD = rf"^\s*((?:{NESTED_ANNOTATION}\s*)*)(.*?)\s*$"
_ONTOLOGY = r"^\s*Ontology\(\s*(<[^<>\s]*>)?\s*(<[^<>\s]*>)?\s*$"
_TOP_ANNOTATION = rf"^\s*Annotation\(\s*({TERM})\s+({VALUE})\s*\)\s*$"
_DECL = rf"^(Class|ObjectProperty|AnnotationProperty|DataProperty|NamedIndividual|Datatype)\(\s*({TERM})\s*\)$"
_ANN = rf"^({TERM})\s+({TERM})\s+({VALUE})$"
_PAIR = rf"^({TERM})\s+({TERM})$"
_LEFT_EXPR = rf"^({TERM})\s+(.+)$"
_SOME_ONLY = rf"^{SOME}$"
_INTER = r"^ObjectIntersectionOf\((.*)\)$"
# What a list of two or more names leaves when they are taken out; one pattern for a long list would overflow the stack.
_BLANKS = r"^\s+$"
_FIRST = rf"^({TERM})"
_FIRST_NAME = rf"^({TERM})(?:\s|$)"
# Two or more arguments with a compound one among them.
_COMPOUND = r"^\S.*\).*$"
# The leading names of a list of classes, and what follows them.
_CHAIN = rf"^((?:{TERM}\s+)+)(.*)$"
_SECOND = rf"^{TERM}\s+({TERM})"


def parse_axiom_lines(lines: DataFrame, max_sources: int = 10_000) -> DataFrame:
    """Parse functional-syntax lines into the ``axioms`` table (see module doc).

    ``lines`` has columns ``source``, ``line_no`` and ``text``. Repeated
    lines of a source count once, under their first line number. The work
    is staged: split each line into keyword and body, classify it, pull out
    the raw name and value tokens of its kind, then resolve the tokens. The
    stages are SQL expressions, so building the plan costs a handful of
    calls into the JVM whatever the size of the expressions.
    """
    distinct = distinct_lines(lines)
    maps = source_prefix_maps(distinct, max_sources)
    q = _q
    logical = ", ".join(f"'{kw}'" for kw in AXIOM_KEYWORDS if kw not in ("Declaration", "AnnotationAssertion"))
    keywords = ", ".join(f"'{kw}'" for kw in ["Prefix", "Ontology", "Annotation", *AXIOM_KEYWORDS])

    s1 = distinct.join(maps, "source", "left").selectExpr(
        "source", "line_no", "text", "declared",
        f"CASE WHEN text RLIKE {q(_HEAD)} AND {_balanced('text')} THEN regexp_extract(text, {q(_HEAD)}, 1) END AS keyword",
        f"regexp_extract(text, {q(_HEAD)}, 2) AS inner",
    ).selectExpr(
        "*",
        f"regexp_extract(inner, {q(_LEAD)}, 1) AS annots",
        f"regexp_extract(inner, {q(_LEAD)}, 2) AS body",
    )

    kind = f"""CASE
        WHEN text RLIKE {q(_ONTOLOGY)} THEN 'ontology'
        WHEN text RLIKE {q(_TOP_ANNOTATION)} THEN 'ontology_annotation'
        WHEN keyword = 'Declaration' AND body RLIKE {q(_DECL)} THEN 'declaration'
        WHEN keyword = 'AnnotationAssertion' AND body RLIKE {q(_ANN)} THEN 'annotation'
        WHEN keyword = 'SubClassOf' AND body RLIKE {q(_LEFT_EXPR)} THEN 'subclass'
        WHEN keyword = 'EquivalentClasses' AND body RLIKE {q(_LEFT_EXPR)} THEN 'equivalent'
        WHEN keyword = 'ObjectPropertyDomain' AND body RLIKE {q(_PAIR)} THEN 'domain'
        WHEN keyword IN ('SubObjectPropertyOf', 'SubAnnotationPropertyOf') AND body RLIKE {q(_PAIR)} THEN 'subproperty'
        WHEN keyword = 'DisjointClasses' AND regexp_replace(body, {q(TERM)}, '') RLIKE {q(_BLANKS)} THEN 'disjoint'
        WHEN keyword IS NOT NULL AND keyword != '' AND keyword NOT IN ({keywords}) THEN 'other'
        WHEN keyword IN ({logical}) AND body RLIKE {q(_COMPOUND)} THEN 'other'
        END"""
    s2 = s1.selectExpr("source", "line_no", "text", "declared", "annots", "body", f"{kind} AS kind")

    # Several equivalent classes are a chain: each is equivalent to the next. A line of no kind has no
    # parts and ends here. A filter on the kind would be moved below the steps above and repeat them all.
    chain = f"array_append(regexp_extract_all(regexp_extract(body, {q(_CHAIN)}, 1), {q(TERM)}, 0), regexp_extract(body, {q(_CHAIN)}, 2))"
    links = f"transform(slice({chain}, 2, size({chain}) - 1), (part, i) -> concat({chain}[i], ' ', part))"
    s2 = s2.selectExpr(
        "source", "line_no", "text", "declared", "annots", "kind",
        f"explode(CASE WHEN kind IS NULL THEN CAST(array() AS array<string>) WHEN kind = 'equivalent' THEN {links} ELSE array(body) END) AS body")

    cls = "kind IN ('subclass', 'equivalent')"
    s3 = s2.selectExpr(
        "source", "line_no", "text", "declared", "annots", "kind", "body",
        f"""CASE WHEN kind = 'ontology' THEN regexp_extract(text, {q(_ONTOLOGY)}, 1)
            WHEN kind = 'declaration' THEN regexp_extract(body, {q(_DECL)}, 2)
            WHEN kind = 'annotation' THEN regexp_extract(body, {q(_ANN)}, 2)
            WHEN kind IN ('subclass', 'equivalent', 'domain', 'subproperty', 'disjoint')
              THEN regexp_extract(body, {q(_FIRST)}, 1)
            WHEN kind = 'other' THEN regexp_extract(body, {q(_FIRST_NAME)}, 1) END AS t_subject""",
        f"""CASE WHEN kind = 'declaration' THEN regexp_extract(body, {q(_DECL)}, 1)
            WHEN kind = 'annotation' THEN regexp_extract(body, {q(_ANN)}, 1)
            WHEN kind = 'ontology_annotation' THEN regexp_extract(text, {q(_TOP_ANNOTATION)}, 1) END AS t_predicate""",
        f"""CASE WHEN kind = 'ontology' THEN nullif(regexp_extract(text, {q(_ONTOLOGY)}, 2), '')
            WHEN kind = 'annotation' THEN regexp_extract(body, {q(_ANN)}, 3)
            WHEN kind = 'ontology_annotation' THEN regexp_extract(text, {q(_TOP_ANNOTATION)}, 2)
            WHEN kind IN ('domain', 'subproperty') THEN regexp_extract(body, {q(_PAIR)}, 2)
            WHEN kind = 'disjoint' THEN regexp_extract(body, {q(_SECOND)}, 1) END AS t_value""",
        f"CASE WHEN {cls} THEN regexp_extract(body, {q(_LEFT_EXPR)}, 2) END AS expr",
    )

    s4 = s3.selectExpr(
        "*",
        f"""CASE WHEN expr RLIKE {q('^' + TERM + '$')} THEN 'iri'
            WHEN expr RLIKE {q(_SOME_ONLY)} THEN 'some'
            WHEN expr RLIKE {q(_INTER)}
              AND regexp_replace(regexp_extract(expr, {q(_INTER)}, 1), {q(ITEM)}, '') RLIKE {q(r'^\s*$')}
              THEN 'intersection'
            WHEN expr IS NOT NULL THEN 'expression' END AS shape""",
    )

    v = _value_sql("t_value")
    items = f"regexp_extract_all(regexp_extract(expr, {q(_INTER)}, 1), {q(ITEM)}, 0)"
    some1 = f"regexp_extract(it, {q(SOME)}, 1)"
    some2 = f"regexp_extract(it, {q(SOME)}, 2)"
    conjuncts = (
        f"transform({items}, it -> named_struct("
        f"'property', CASE WHEN startswith(it, 'ObjectSomeValuesFrom(') THEN {_resolve(some1)} END, "
        f"'filler', CASE WHEN startswith(it, 'ObjectSomeValuesFrom(') THEN {_resolve(some2)} ELSE {_resolve('it')} END))"
    )
    # The simple conjuncts of an intersection that also has compound ones.
    prop_filler = "split(substring(it, 2, length(it) - 2), ' ')"
    simple = (
        f"transform({direct_parts('expr')}, it -> named_struct("
        f"'property', CASE WHEN startswith(it, '\"') THEN {_resolve(prop_filler + '[0]')} END, "
        f"'filler', CASE WHEN startswith(it, '\"') THEN {_resolve(prop_filler + '[1]')} ELSE {_resolve('it')} END))"
    )
    restricted = f"regexp_extract_all({_mask_literals('expr')}, {q(RESTRICTION)}, %d)"
    restrictions = (
        f"transform(arrays_zip({restricted % 1}, {restricted % 2}), "
        f"r -> named_struct('type', r['0'], 'property', {_resolve("r['1']")}))"
    )
    no_props = f"regexp_replace({_mask_literals('expr')}, {q(rf'Object(?:Some|All)ValuesFrom\(\s*{TERM}')}, '((')"
    names = f"filter(regexp_extract_all({no_props}, {q('(' + TERM + ')')}, 1), t -> NOT t RLIKE {q('^[A-Z][A-Za-z]+$')})"
    disjoint_terms = f"regexp_extract_all(body, {q('(' + TERM + ')')}, 1)"
    some_prop = _resolve(f"regexp_extract(expr, {q(_SOME_ONLY)}, 1)")
    some_filler = _resolve(f"regexp_extract(expr, {q(_SOME_ONLY)}, 2)")

    return s4.selectExpr(
        "source",
        "line_no",
        "text",
        "kind",
        f"{_resolve('t_subject')} AS subject",
        f"""CASE WHEN kind = 'declaration' THEN t_predicate
            WHEN {cls} AND shape = 'some' THEN {some_prop}
            ELSE {_resolve('t_predicate')} END AS predicate""",
        f"""CASE WHEN {cls} AND shape = 'iri' THEN {_resolve('expr')}
            WHEN {cls} AND shape = 'some' THEN {some_filler}
            WHEN {cls} THEN CAST(NULL AS STRING)
            ELSE {v['object']} END AS object""",
        f"""CASE WHEN {cls} THEN shape
            WHEN kind IN ('domain', 'subproperty', 'disjoint', 'ontology') AND t_value IS NOT NULL THEN 'iri'
            ELSE {v['object_kind']} END AS object_kind""",
        f"CASE WHEN NOT {cls} THEN {v['datatype']} END AS datatype",
        f"CASE WHEN NOT {cls} THEN {v['lang']} END AS lang",
        f"""CASE WHEN {cls} AND shape = 'intersection' THEN {conjuncts}
            WHEN {cls} AND shape = 'expression' AND expr RLIKE {q(_INTER)} THEN {simple}
            ELSE CAST(array() AS {T.ArrayType(CONJUNCT).simpleString()}) END AS conjuncts""",
        f"""CASE WHEN {cls} THEN transform({names}, t -> {_resolve('t')})
            WHEN kind = 'disjoint' THEN transform({disjoint_terms}, t -> {_resolve('t')})
            ELSE CAST(array() AS array<string>) END AS expr_terms""",
        f"""CASE WHEN {cls} THEN {restrictions}
            ELSE CAST(array() AS array<struct<type: string, property: string>>) END AS restrictions""",
        f"{_nested_sql('annots')} AS annotations",
        f"coalesce(try_element_at(declared, 'obo'), '{config.OBO_BASE}') AS obo",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither an axiom nor a header, comment, blank or bracket.

    These are reported rather than dropped silently: truncated axioms,
    unbalanced brackets, and axiom shapes the reader does not model.
    """
    distinct = distinct_lines(lines)
    text = F.col("text")
    ignorable = (
        text.rlike(r"^\s*$")
        | text.rlike(r"^\s*#")
        | text.rlike(r"^\s*\)\s*$")
        | text.rlike(r"^\s*Prefix\(")
        | text.rlike(r"^\s*Ontology\(")
    )
    parsed = parse_axiom_lines(lines).select("source", "text")
    return distinct.filter(~ignorable).join(parsed, ["source", "text"], "left_anti")
