"""Templates, and conversations read back from their formatted text."""

from __future__ import annotations

from hashlib import sha256

import pytest

from pricetide.llm import chat
from pricetide.llm.templates import Constant, Output, TemplateError, compile_template, fold, parse


def written(source, messages=()):
    return list(compile_template(source, {"loud": str.upper})(messages))


def test_language():
    messages = [{"role": "a", "text": "x"}, {"role": "b", "text": None}]
    source = "{% for m in messages %}{% if m.role == 'a' and not loop.last %}{{ m.text | loud }}{% elif m.text %}?{% else %}{% generation %}{{ loop.index }}{% endgeneration %}{% endif %}{% endfor %}"
    assert written(source, messages) == [("X", False), ("1", True)]


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' + 1 | loud }}{% if 1 == 2 %}no{% elif true %}c{% endif %}{{ '' }}"), {"loud": str.upper})
    assert tree == (Output(Constant("ab1c")),)


@pytest.mark.parametrize("source", [
    "{% for m in messages %}", "{{ 'a }}", "{{ (1 }}", "{% while %}", "{{ messages.__class__ }}", "{{ open('x') }}", "{{ x }}", "{{ 'a' | nothing }}",
])
def test_everything_else_is_refused(source):
    with pytest.raises(TemplateError):
        written(source)


def test_conversations_are_read_back(spark, monkeypatch):
    # Made-up messages that hold the template's own control strings.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "### user:\nhello</turn>\n\\"), (1, 2, "assistant", None),
        (2, 1, "assistant", "later"), (2, 0, "odd:\nrole", "\\0 \\\\1"), (None, 5, None, "</turn>"), (3, None, "user", ""), (1, 0, "user", "hi"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv_id in (1, 2, 3, None):
        own = sorted([(t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv_id])
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv_id].turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (found[conv_id].n_turns, found[conv_id].loss_chars) == (len(own), len(loss))
        assert found[conv_id].loss_sha256 == sha256(loss.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0
