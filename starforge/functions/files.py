"""File paths, extensions, languages and commit-message grading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.labels import is_blank

# Programming language of each file extension, matched case-sensitively.
# Any other extension is 'Other'.
LANGUAGE_EXTENSIONS = {
    "C#": ("cs", "csx"),
    "C/C++": ("c", "cc", "cpp", "cxx", "c++", "h", "H", "hh", "hpp", "hxx", "h++"),
    "Dart": ("dart",),
    "Go": ("go",),
    "Java": ("java", "class", "jar", "jmod", "jsp"),
    "JavaScript": ("js", "cjs", "mjs"),
    "Kotlin": ("kt", "kts", "ktm"),
    "Lua": ("lua",),
    "PHP": ("php", "phar", "phtml", "pht", "phps"),
    "Python": ("py", "pyi", "pyc", "pyd", "pyo", "pyw", "pyz"),
    "R": ("r", "rdata", "rds", "rda"),
    "Ruby": ("rb",),
    "Rust": ("rs", "rlib"),
    "Scala": ("scala", "sc"),
    "SQL": ("sql",),
    "Swift": ("swift", "SWIFT"),
    "TypeScript": ("ts", "tsx"),
}

OTHER_LANGUAGE = "Other"
EMPTY_EXTENSION_LANGUAGE = "Empty Value"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole path if it has none)."""
    return F.substring_index(_c(path), "/", -1)


def file_dir(path: Column | str) -> Column:
    """Text before the last '/'; empty when the path has no '/'."""
    return F.regexp_extract(_c(path), r"(?s)^(.*)/", 1)


def file_extension(path: Column | str) -> Column:
    """Text after the last '.' of the file name, or the whole name if it has no dot."""
    return F.substring_index(file_name(path), ".", -1)


def _extension_map() -> Column:
    pairs = []
    for language, extensions in LANGUAGE_EXTENSIONS.items():
        for ext in extensions:
            pairs += [F.lit(ext), F.lit(language)]
    return F.create_map(*pairs)


def language_of(extension: Column | str) -> Column:
    """Language of an extension: null stays null, an empty one is 'Empty Value'."""
    ext = _c(extension)
    return (F.when(ext.isNull(), F.lit(None).cast("string"))
            .when(ext == "", F.lit(EMPTY_EXTENSION_LANGUAGE))
            .otherwise(F.coalesce(F.try_element_at(_extension_map(), ext),
                                  F.lit(OTHER_LANGUAGE))))


def labelled_language(extension: Column | str) -> Column:
    """Language label of a file dimension row: 'Not available' for a null
    extension, 'Empty Value' for a blank one."""
    ext = _c(extension)
    return (F.when(ext.isNull(), F.lit("Not available"))
            .when(is_blank(ext), F.lit(EMPTY_EXTENSION_LANGUAGE))
            .otherwise(language_of(ext)))


def good_message(message: Column | str, max_len: int = 80) -> Column:
    """True when a message has 1 to ``max_len`` characters (code points)."""
    n = F.char_length(_c(message))
    return F.coalesce(n.between(1, max_len), F.lit(False))


def grade_message(message: Column | str, max_len: int = 80) -> Column:
    return F.when(good_message(message, max_len), F.lit("Good message")).otherwise(
        F.lit("It could be better"))
