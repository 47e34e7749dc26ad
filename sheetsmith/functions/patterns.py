"""Regular expressions shared by the repairs and the data-quality rules (Java regex syntax).

The rule patterns are the ones the validation rules are defined by; they are kept as written.
"""

# Unicode whitespace: Java's \s under (?U) plus the separators \x1c-\x1f, which together are
# exactly the characters Python's str.isspace() accepts.
WS_CLASS = r"[\s\x1c-\x1f]"
WS = r"(?U)" + WS_CLASS

# The same set as plain characters (every whitespace character lies in the Basic Multilingual Plane),
# for Spark's regex-free trim.
WS_CHARS = "".join(chr(i) for i in range(0x10000) if chr(i).isspace())

# Value rules of the validation suite.
DIGITS = r"^\d+\z"
EMAIL_LOOSE = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"
EMAIL_STRICT = r"^[a-zA-Z0-9._-]+@[a-zA-Z0-9-]+\.[a-zA-Z]{2,3}\z"
# Name rules; \s is ASCII whitespace here (Java's default \s).
NAME = r"^[a-zA-Z\s]+\z"
NAME_OR_EMPTY = r"^[a-zA-Z\s]*\z"

# The text NULL with optional Unicode whitespace around it.
PADDED_NULL = r"(?U)^" + WS_CLASS + r"*NULL" + WS_CLASS + r"*\z"

# Timestamp rule: four-digit year, the other fields one or two digits, one space; later text ignored.
TS_PREFIX = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})"
