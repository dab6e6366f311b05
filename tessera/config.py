"""Names and identifier bases the jobs use by default.

The values below are those of the source database and vocabularies; every
operator takes them as parameters so other deployments can change them.
"""

# Entity kinds, as uniquename prefixes in the feature table.
COMBINATION = "FBco"
ALLELE = "FBal"
TOOL = "FBto"
INSERTION = "FBti"
CONSTRUCT = "FBtp"

# Relation (cvterm) names used by the extracts.
PARTIALLY_PRODUCED_BY = "partially_produced_by"
ASSOCIATED_WITH = "associated_with"
PRODUCED_BY = "producedby"
# Relations from an allele (or construct) to a tool.
TOOL_RELATIONS = ("encodes_tool", "carries_tool", "tagged_with", "has_reg_region")

# xref_db name of the tool-use vocabulary.
TOOL_VOCABULARY_DB = "FBcv"

# Identifier prefixes written into extracts.
ENTITY_ID_PREFIX = "FlyBase:"
TERM_ID_PREFIX = "FBcv:"

# Root of the tool-use subtree that curated terms must lie under.
TOOL_USE_ROOT = "FBcv:0009027"

# Template constants: parent class of combinations, parent class of alleles,
# the member-restriction property and the xref written on every entity.
COMBINATION_PARENT = "EXT:0000010"
ALLELE_PARENT = "SO:0001023"
HEMIDRIVER_PROPERTY = "EXT:0000008"
TEMPLATE_XREF = "FlyBase"

# Bases used to expand template CURIEs into IRIs: entity reports of the
# source database, and the namespace of the extension vocabulary (the one
# its files declare for the ``ext:`` prefix, which holds the combination
# parent class and the member property).
ENTITY_BASE = "http://flybase.org/reports/"
EXTENSION_BASE = "http://ext.example.org/vocab/"
OBO_BASE = "http://purl.obolibrary.org/obo/"
# Prefixes that follow the OBO pattern P:X -> OBO_BASE + P_X.
OBO_PREFIXES = ("SO", "FBcv", "IAO", "RO")

# Well-known vocabulary namespaces.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
OIO = "http://www.geneontology.org/formats/oboInOwl#"
DC_ELEMENTS = "http://purl.org/dc/elements/1.1/"
DC_TERMS = "http://purl.org/dc/terms/"

# Prefixes resolved when a vocabulary file uses them without declaring them.
DEFAULT_PREFIXES = {
    "rdf": RDF,
    "rdfs": RDFS,
    "owl": OWL,
    "xsd": XSD,
    "oio": OIO,
    "oboInOwl": OIO,
    "dc": DC_ELEMENTS,
    "dcterms": DC_TERMS,
    "obo": OBO_BASE,
}

RDFS_LABEL = RDFS + "label"
RDFS_SUBCLASS_OF = RDFS + "subClassOf"
RDFS_SEE_ALSO = RDFS + "seeAlso"
OWL_DEPRECATED = OWL + "deprecated"
XSD_STRING = XSD + "string"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_ANY_URI = XSD + "anyURI"
