"""DuckDB reference queries for :mod:`chatgauge.plans.text`.

DuckDB regexes support neither backreferences nor lookarounds, so repeats are detected by comparing adjacent list
elements, and word boundaries are marked with control characters.
"""

from chatgauge.plans.shared_sql import WHITESPACE_CHARACTERS, WORD_CHARACTERS, words

# The fourteen emoticon patterns, in the order they are applied.
_LAUGH_PATTERNS = (
    r"[:=-]-?\)+",
    r"[:=-]-?\]+",
    "xd+",
    r"\^\^|\^_\^",
    ":>+",
    "haha+",
    "hihi+",
    "kk+",
)
_SAD_PATTERNS = (r"([:=]-?\(+)+", ":<+", "t_t|tt_tt|;_;|tot", r":''\(", "huhu+", "hix+")


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _remove_matches(text: str, pattern: str, drop_condition: str) -> str:
    """Return SQL that concatenates the matches ``p`` of ``pattern``, skipping ``p[i]`` if ``drop_condition`` holds."""
    filtered_matches = (
        f"list_filter(p, lambda _, i: NOT coalesce({drop_condition}, false))"
    )
    return _let(
        "p",
        f"regexp_extract_all({text}, '{pattern}')",
        f"array_to_string({filtered_matches}, '')",
    )


def _normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARACTERS}]+', ' ', 'g'), ' ')"


def _remove_links_and_mentions(text: str) -> str:
    text = f"regexp_replace({text}, '(http|www)[^{WHITESPACE_CHARACTERS}]+', '', 'g')"
    return f"regexp_replace({text}, '@[{WORD_CHARACTERS}]+', '', 'g')"


def _tag_emoticons(text: str) -> str:
    for tag, patterns in (("LAUGH", _LAUGH_PATTERNS), ("SAD", _SAD_PATTERNS)):
        for pattern in patterns:
            text = f"regexp_replace({text}, '{pattern}', ' <{tag}> ', 'gi')"
    return text


def _collapse_repeated_letters(text: str) -> str:
    letter_pattern = r"[a-zà-ãè-êìíò-õùúýăđĩũơư\x{1ea1}-\x{1ef9}]"
    is_letter = f"regexp_matches(p[i], '{letter_pattern}') AND p[i] = lower(p[i])"
    return _remove_matches(
        text, "(?s).", f"i > 2 AND p[i] = p[i - 1] AND p[i] = p[i - 2] AND {is_letter}"
    )


def _collapse_repeated_words(text: str) -> str:
    is_repeat = "(i > 2 AND p[i - 1] = ' ' AND p[i] = p[i - 2]) OR (i > 1 AND p[i] = ' ' AND p[i - 1] = p[i + 1])"
    return _remove_matches(
        text, f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+", is_repeat
    )


def _strip_tag_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '<[{WHITESPACE_CHARACTERS}]*([{WORD_CHARACTERS}]+)[{WHITESPACE_CHARACTERS}]*>', '<\1>', 'g')"


def _replace_words(text: str, lookup: str) -> str:
    replaced = f"list_transform({words(text)}, lambda word: coalesce({lookup}, word))"
    return _let("replaced", replaced, "array_to_string(replaced, ' ')")


def _tag_slang(text: str) -> str:
    def mark_word_boundaries(expr: str) -> str:
        return rf"regexp_replace({expr}, '[{WORD_CHARACTERS}]+', chr(1) || chr(2) || '\0' || chr(1) || chr(2), 'g')"

    pattern = f"chr(2) || regexp_escape(trim({mark_word_boundaries('term')}, chr(1) || chr(2))) || '+' || chr(1)"
    replaced = f"translate(regexp_replace({mark_word_boundaries('so_far')}, {pattern}, slang[term], 'gi'), chr(1) || chr(2), '')"
    reduce_expr = f"CASE WHEN contains(lower(so_far), lower(term)) THEN {replaced} ELSE so_far END"
    return f"list_reduce(list_prepend({text}, map_keys(slang)), lambda so_far, term: {reduce_expr})"


def _dictionary(kind: str) -> str:
    return f"map_from_entries(list((term, replacement) ORDER BY place) FILTER (kind = '{kind}')) AS {kind}"


_DICTIONARIES = f"""
    dictionaries AS (
        SELECT {_dictionary("gamer")}, {_dictionary("teencode")}, {_dictionary("slang")}
        FROM (SELECT kind, term, min(entry_no) AS place, arg_max(replacement, entry_no) AS replacement
              FROM lexicon GROUP BY ALL)
    )"""


def cleaned_cte(messages_table: str) -> str:
    """Build the ``cleaned_rows`` CTE: ``messages_table`` plus a ``cleaned`` column derived from ``message``."""
    steps = [
        _tag_emoticons(_remove_links_and_mentions("cleaned")),
        _collapse_repeated_letters("cleaned"),
        _replace_words("cleaned", "gamer[lower(word)]"),
        _replace_words("cleaned", "teencode[word]"),
        _tag_slang("cleaned"),
        _collapse_repeated_words("cleaned"),
        _normalize_whitespace(_strip_tag_whitespace("cleaned")),
    ]
    query = f"SELECT *, lower(coalesce(message, '')) AS cleaned FROM {messages_table}, dictionaries"
    for step in steps:
        query = f"SELECT * REPLACE ({step} AS cleaned) FROM ({query})"
    return f"{_DICTIONARIES}, cleaned_rows AS MATERIALIZED (SELECT * EXCLUDE (gamer, teencode, slang) FROM ({query}))"


def _cleaning_step_query(step: str) -> str:
    return f"WITH {_DICTIONARIES} SELECT row_id, {step} AS cleaned FROM labeled_chat, dictionaries"


def token_ids(table: str, keys: str) -> str:
    """Build a query that selects ``keys`` and encodes the ``cleaned`` column as ``input_ids`` and ``attention_mask``."""
    tokens = words(
        r"regexp_replace(cleaned, '<(INTENSITY|PROFANITY|LAUGH|SAD)>', ' \0 ', 'g')"
    )
    return f"""
    SELECT {keys}, list_resize([0] || ids || [2], 128, 1)::BIGINT[] AS input_ids,
           list_transform(range(128), lambda at_position: (at_position < len(ids) + 2)::BIGINT) AS attention_mask
    FROM (SELECT {keys}, coalesce(found, []) AS ids FROM {table} LEFT JOIN (
              SELECT {keys}, list(coalesce(token_id, 3) ORDER BY place) AS found
              FROM (SELECT {keys}, generate_subscripts({tokens}, 1) AS place, unnest({tokens}) AS token FROM {table})
              LEFT JOIN model_tokens USING (token) WHERE place <= 126 GROUP BY ALL
          ) USING ({keys}))"""


BASIC_NORMAL_FORM = _cleaning_step_query(
    _normalize_whitespace("lower(coalesce(message, ''))")
)
WITHOUT_LINKS_AND_MENTIONS = _cleaning_step_query(_remove_links_and_mentions("message"))
WITH_EMOTICON_TAGS = _cleaning_step_query(_tag_emoticons("message"))
WITH_COLLAPSED_LETTERS = _cleaning_step_query(_collapse_repeated_letters("message"))
WITHOUT_REPEATED_EMOJI = _cleaning_step_query(
    _remove_matches(
        "message", "(?s).", "i > 1 AND p[i] = p[i - 1] AND unicode(p[i]) >= 65536"
    )
)
WITHOUT_NOISE = _cleaning_step_query(
    rf"regexp_replace(message, '[^{WORD_CHARACTERS}{WHITESPACE_CHARACTERS}\x{{10000}}-\x{{10ffff}}<>!?+()\[\]-]', ' ', 'g')"
)
WITHOUT_REPEATED_WORDS = _cleaning_step_query(_collapse_repeated_words("message"))
WITHOUT_TAG_WHITESPACE = _cleaning_step_query(_strip_tag_whitespace("message"))
WITH_SLANG_TAGS = _cleaning_step_query(_tag_slang("message"))
WITH_PLAIN_GAMING_TERMS = _cleaning_step_query(
    _replace_words("message", "gamer[lower(word)]")
)
WITH_EXPANDED_ABBREVIATIONS = _cleaning_step_query(
    _replace_words("message", "teencode[word]")
)
CLEANED_MESSAGES = (
    f"WITH {cleaned_cte('labeled_chat')} SELECT row_id, cleaned FROM cleaned_rows"
)
ENCODED_MESSAGES = (
    f"WITH {cleaned_cte('labeled_chat')} {token_ids('cleaned_rows', 'row_id')}"
)
