"""Naive character-by-character reference implementations of the text rules, used to verify the Spark expressions."""

import re


def _find_string_end(text: str, start: int) -> int | None:
    """Return the index just past the string literal that opens at `start`, or None if it is unterminated."""
    quote, index = text[start], start + 1
    while index < len(text):
        if text[index] == "\\" or text[index : index + 2] == quote * 2:
            index += 2
        elif text[index] == quote:
            return index + 1
        else:
            index += 1
    return None


def _tokenize(text: str) -> list[tuple[str, str]]:
    tokens, index = [], 0
    while index < len(text):
        kind, end = "other", None
        if text[index] in "'\"":
            kind = "string"
            end = _find_string_end(text, index)
        elif text[index] == "`" and "`" in text[index + 1 :]:
            kind, end = "name", text.index("`", index + 1) + 1
        elif text.startswith("/*", index) and "*/" in text[index + 2 :]:
            kind = "comment"
            end = text.index("*/", index + 2) + 2
        elif text.startswith(("-- ", "#"), index):
            kind = "comment"
            end = (text + "\n").index("\n", index)
        if end is None:
            kind, end = "other", index + 1
        tokens.append((kind, text[index:end]))
        index = end
    return tokens


def blank_literals(text: str) -> str:
    return "".join(
        {"string": "?", "comment": " "}.get(kind, token)
        for kind, token in _tokenize(text)
    )


def fingerprint(text: str) -> str:
    text = blank_literals(text).lower()
    text = re.sub(r"(?a)\b(0x[0-9a-f]+|\d+(\.\d+)?(e[+-]?\d+)?)\b", "?", text)
    text = re.sub(r"(?a)\s+", " ", text)
    placeholders_pattern = r"\( *\?( *, *\?)* *\)"
    text = re.sub(
        rf"(?a)\b(in|values) *{placeholders_pattern}( *, *{placeholders_pattern})*",
        r"\1 (?+)",
        text,
    )
    return text.strip(" ").removesuffix(";").strip(" ")


def extract_like_patterns(text: str) -> list[str]:
    patterns, preceding_sql = [], ""
    for kind, token in _tokenize(text):
        if (
            kind == "string"
            and len(token) > 2
            and re.search(r"(?ai)\blike\s*\Z", preceding_sql)
        ):
            patterns.append(token[1:-1])
        preceding_sql = preceding_sql + token if kind == "other" else ""
    return patterns


def extract_single_quoted_values(line: str) -> list[str]:
    values, index = [], 0
    while index < len(line):
        end = _find_string_end(line, index) if line[index] == "'" else None
        if end:
            values.append(line[index + 1 : end - 1])
        index = end or index + 1
    return [value for value in values if value]


def extract_condition_values(line: str) -> list[str]:
    if not re.search(
        "attached|Message:|expanded_query|(original|resulting)_condition|constant_condition_in_bnl",
        line,
    ):
        return []
    text = line.partition(":")[2].strip(" \t\r\f\v").removesuffix(",")
    if (
        line.lstrip(" \t\r\f\v").startswith('"')
        and len(text) > 1
        and text[0] == text[-1] == '"'
    ):
        text = re.sub(r'\\(["\\])', r"\1", text[1:-1])
    return [value for value in text.split('"')[1:-1:2] if value]


def classify_literal(literal: str) -> str:
    if re.match(r"(?a)\d{4}-\d\d-\d\d", literal):
        return "date"
    characters = set(literal)
    kind = (
        "intfloat"
        if characters <= set("0123456789")
        else "float" if characters <= set("0123456789.,") else "alpha"
    )
    prefix, suffix = (
        character if character in "%_" else ""
        for character in (literal[0], literal[-1])
    )
    return (
        prefix
        + kind
        + "-perc" * ("%" in literal[1:-1])
        + "-unders" * ("_" in literal[1:-1])
        + suffix
    )


def mask_plans(texts: list[str]) -> list[str]:
    """Mask one collection's plans, one literal at a time."""
    lines = [line for text in texts for line in text.split("\n")]
    literals = {
        value
        for line in lines
        for value in extract_single_quoted_values(line) + extract_condition_values(line)
    }
    masked = []
    for text in texts:
        segments = [(text, False)]
        for literal in sorted(literals, key=lambda literal: (-len(literal), literal)):
            previous_segments, segments = segments, []
            for segment, is_masked in previous_segments:
                first, *rest = [segment] if is_masked else segment.split(literal)
                segments.append((first, is_masked))
                for part in rest:
                    segments += [(classify_literal(literal), True), (part, False)]
        masked.append("".join(segment for segment, _ in segments))
    return masked
