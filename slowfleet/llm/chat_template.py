r"""The chat template: typed content parts, a visitor that flattens them to text, and a parser for that text.

    <turn role="user">What is this? <image 0></turn>
    <turn role="assistant">A cat.</turn>

Text is escaped by doubling backslashes and inserting a backslash after the `<` of anything that
looks like a marker, so `</turn>` becomes `<\/turn>`. This prevents text from closing its turn,
spoofing an attachment or being tokenized as a control string. Roles are percent-encoded.
"""

import itertools
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, fields
from urllib.parse import quote, unquote

from slowfleet.scaling.python_tasks import register_pickle_by_value

NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn|image|audio|document)")
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
PLACEHOLDER = re.compile(r"<(?:image|audio|document) \d+>")


@dataclass(frozen=True)
class Text:
    text: str | None = None


@dataclass(frozen=True)
class Image:
    uri: str | None = None
    width: int | None = None
    height: int | None = None


@dataclass(frozen=True)
class Audio:
    uri: str | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class Document:
    uri: str | None = None
    pages: int | None = None


Part = Text | Image | Audio | Document
PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. An attachment with a missing or invalid size costs `unmeasured`."""

    patch_pixels: int = 28
    per_second: int = 25
    per_page: int = 256
    unmeasured: int = 256


def as_part(values: dict | None) -> Part:
    """Build a part from a struct. Unknown types default to `Document` if there is a URI, and `Text` otherwise."""
    values = values or {}
    part_cls = PART_TYPES.get(values.get("type")) or (
        Document if values.get("uri") else Text
    )
    return part_cls(*(values.get(field.name) for field in fields(part_cls)))


def escape(text: str) -> str:
    """Escape backslashes and control strings."""
    return NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return ESCAPE.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return each turn's role and original text, with attachment placeholders removed."""
    return [
        (unquote(role), unescape(PLACEHOLDER.sub("", body)))
        for role, body in TURN.findall(formatted)
    ]


class ConversationFlattener:
    """Visitor that renders turns and their parts in order. Offsets are in code points, and span ends are exclusive."""

    def __init__(self, costs: TokenCosts, trained_role: str):
        self.costs = costs
        self.trained_role = trained_role
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append a turn. Adjacent text parts are merged first so that a control string split across them is escaped."""
        self._append(f'<turn role="{quote(role, safe="")}">')
        for is_text, group in itertools.groupby(
            parts, key=lambda part: isinstance(part, Text)
        ):
            for part in (
                [Text("".join(part.text or "" for part in group))] if is_text else group
            ):
                self.visit(part, trained=role == self.trained_role)
        self._append("</turn>\n")

    def visit(self, part: Part, trained: bool) -> None:
        """Append escaped text or an attachment placeholder. Text is added to the loss mask if `trained` is true."""
        match part:
            case Text(text) if text:
                span = self._append(escape(text))
                if trained:
                    self.loss_spans.append(span)
            case Image(uri, width, height):
                n_cols, n_rows = (
                    _ceil_or_zero((side or 0) / self.costs.patch_pixels)
                    for side in (width, height)
                )
                self._attach("image", uri, n_cols * n_rows)
            case Audio(uri, seconds):
                self._attach(
                    "audio", uri, _ceil_or_zero((seconds or 0) * self.costs.per_second)
                )
            case Document(uri, pages):
                self._attach(
                    "document", uri, _ceil_or_zero(pages or 0) * self.costs.per_page
                )

    def _attach(self, part_type: str, uri: str | None, tokens: int) -> None:
        span = self._append(f"<{part_type} {len(self.attachments)}>")
        self.attachments.append(
            {
                "type": part_type,
                "uri": uri,
                **span,
                "tokens": tokens or self.costs.unmeasured,
            }
        )

    def _append(self, text: str) -> dict:
        self.pieces.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def _ceil_or_zero(value: float) -> int:
    """Round up, or return 0 if the value is NaN or out of range."""
    return math.ceil(value) if 0 < value < 1 << 31 else 0


register_pickle_by_value(__name__)
