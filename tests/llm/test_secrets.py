import time

import pytest

from clickpulse.llm import secret_scan as S

# All credentials here are made up for the tests.
HEX40 = "0123456789abcdef0123456789abcdef01234567"


def spans(text):
    return [(S.KINDS[k], text[a:b]) for a, k, b in S.secret_spans(text)]


def test_fixed_patterns():
    assert ("assign", f'Token = "{HEX40}') in spans(f'x Token = "{HEX40}" y')
    assert ("hex", HEX40) in spans(f"see {HEX40}.")
    assert spans("password=token: abcdefghijklmnop") == []  # the short match takes the inner name with it
    assert spans("AKIAABCDEFGHIJKLM") == [] and spans("AKIAABCDEFGHIJKLMN") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert spans("0123456789abcde") == [] and spans("paſsword=abcdefghijkl1") == []
    assert spans("token = short") == [] and spans("") == []


def test_constants_reach_sensitive_names():
    text = 'k = "hunter2-horse7"\ncolour = "reddish-brown-9"\nclient_auth = k\nother = colour\n'
    assert spans(text) == [("named", "hunter2-horse7")]
    assert ("named", "Zx9-staple") in spans("{'dbPassword': 'Zx9-staple'}")
    assert spans('token: "see the manual 7"') == [] and spans("key: value1234") == []


@pytest.mark.parametrize("text", [
    'api_key: str = "{}"', 'const apiKey: string = "{}";', "let api_key: &'static str = \"{}\";", "db_password: Optional[str] | None = '{}'",
    "apiKey:string='{}'", "var apiKey: Map<String, String>? = '{}'", '$config["db_password"] = "{}";', "os.environ['TOKEN'] = '{}'",
    '$config["db"]["password"]="{}"', "settings[ 'client_secret' ] = '{}'",
])
def test_typed_and_subscript_assignments(text):
    assert spans(text.format("Zx9-staple")) == [("named", "Zx9-staple")]


@pytest.mark.parametrize(("text", "found"), [
    ('if password == "hunter2-horse7":', ["hunter2-horse7"]),
    ('db_password = "prefix" + "hunter2-horse7"', ["prefix", "hunter2-horse7"]),
    ('db_password = "prefix-" + \\\n    "hunter2"', ["prefix-", "hunter2"]),
    ('db_password = """hunter2-horse7"""', ["hunter2-horse7"]),
    (r'db_password = "hunter2\"horse7"', [r'hunter2\"horse7']),
    ("<password>hunter2-horse7</password>", ["hunter2-horse7"]),
    ('db_password = k\nk = other\nother = "hunter2-horse7"', ["hunter2-horse7"]),
    ('k = "first-value-1"\ndb_password = k\nk = "second-value-2"', ["first-value-1"]),
    ('other = "hunter2-horse7"\nk = other\ndb_password = k', ["hunter2-horse7"]),
    ("db_password = k\nk = db_password", []),
    ('password != "" and colour == "hunter2-horse7"', []),
])
def test_syntax_around_literals(text, found):
    assert [x for kind, x in spans(text) if kind == "named"] == found


def test_long_texts_without_ends_take_linear_time():
    for part in ('k = """', "password = 'a\\", "<password ", 'token = "a" + ', "a = b\nb = a\n", "x: List[", "password = k\n"):
        began = time.process_time()
        S.secret_spans(part * (300_000 // len(part)))
        assert time.process_time() - began < 5, part


def test_values_that_are_no_types():
    assert spans("auth_key: abc=1def2345") == [("named", "abc=1def2345")] and spans("auth_key: Zx9staple = x") == [("named", "Zx9staple")]
    assert spans('k: str = "hunter2-horse7"\nclient_auth: str = k\n') == [("named", "hunter2-horse7")]


def test_scan_and_redaction(spark, nothing):
    rows = [(1, f'a token = "{HEX40}" b', 0), (2, None, 0), (3, "", 0), (4, "clean text", 0), (4, "clean text", 0), (None, f"é {HEX40}", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    found = S.scan_secrets(documents).withColumn("t", S.spans_text("spans")).collect()
    assert sorted((r.doc_id or 0, r.t) for r in found) == [(0, "hex:2:42"), (1, "assign:2:51,hex:11:51,named:11:51"), (2, ""), (3, ""), (4, ""), (4, "")]
    clean = S.redact(documents)
    assert clean.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in clean.collect()) == [
        (0, "é [secret]"), (1, 'a [secret]" b'), (2, ""), (3, ""), (4, "clean text"), (4, "clean text")]
    assert S.scan_secrets(nothing).count() == 0 and S.redact(nothing).count() == 0
