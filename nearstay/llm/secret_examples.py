"""Generate labeled training examples for the secret tagger by injecting synthetic values into corpus snippets.

Real credentials can't be used as training data. All injected values are randomly generated to mimic
the format and context of either credentials or harmless lookalikes (hard negatives).
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In the templates below, {h32} expands to 32 characters from alphabet h, and {h24-40} to between 24 and 40.
_ALPHABETS = {
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "d": digits,
    "h": digits + "abcdef",
    "H": digits + "ABCDEF",
    "l": ascii_lowercase,
    "u": ascii_uppercase + digits,
    "w": ascii_letters + digits + "-_",
}

# Secrets identifiable by format alone, followed by generic ones that are only identifiable from context.
_PREFIXED_SECRET_TEMPLATES = (
    "AKIA{u16}",
    "ASIA{u16}",
    "AIza{w35}",
    "ghp_{a36}",
    "glpat-{w20}",
    "hf_{a34}",
    "npm_{a36}",
    "sk-{a32-48}",
    "sk_live_{a24}",
    "xoxb-{d11}-{d12}-{a24}",
    "eyJ{a17-33}.eyJ{w30-70}.{w43}",
    "{a28-48}",
    "{h32-64}",
)
_GENERIC_SECRET_TEMPLATES = (
    "{a8-32}",
    "{b20-44}",
    "{h16-40}",
    "{H16-40}",
    "{w16-40}",
    "{l5-9}{d2-4}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
)

# Contexts in which secrets appear. <> is the placeholder for the secret, and $ for its name.
_ASSIGNMENT_TEMPLATES = (
    '$ = "<>"',
    "$ = '<>'",
    "$=<>",
    "$: <>",
    '"$": "<>",',
    "export $=<>\n",
    "--$ <>",
    "the $ is <>",
    '$ => "<>"',
    "https://{l6}.com/{l5}?$=<>&{l4}={d2}",
    "Authorization: Bearer <>",
    "Authorization: Basic <>",
    "postgres://{l5}:<>@{l6}.net:{d4}/{l4}",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "apikey",
    "api_key",
    "api-key",
    "access_key",
    "secret_key",
    "private_key",
    "client_secret",
    "auth_token",
    "access_token",
    "db_password",
    "credentials",
)
_PRIVATE_KEY_TEMPLATE = "-----BEGIN $PRIVATE KEY-----\n<>\n-----END $PRIVATE KEY-----"

_NON_SECRET_TEMPLATES = (
    "{l3-12}.{d2}@{l4}{d1}.{l7}.com",
    "+{d1} ({d3}) {d3}-{d4}",
    "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
    "{d12-19}",
    "{d4}-{d2}-{d2}T{d2}:{d2}:{d2}Z",
    "v{d1}.{d2}.{d1}",
    "{u2} {u2}-{u2} {d1}.{d1}",
    "#{h6}",
    "{l2-6}{d1-4}",
    "id {h8}-{h4}-{h4}-{h4}-{h12}",
    "https://{l6}.org/{l5}/{l4}_{d3}.html?{l4}={d2}",
    '{l4-9} = "{l4-12}"',
    "{l4-9}: {d1-6}",
    "{l3-6}_{l3-8}={l3-8}",
    "{l14-30}",
    "get{u1}{l4-8}{u1}{l4-8}()",
    "the $ is {l2-8}",
    "$ {l2-9}",
    "a $. {l2-9}",
    "$ = None",
    "$: true",
)


def generate_example(snippet: str, rng: Random) -> tuple[str, str, str]:
    """Inject a secret, a hard negative or nothing into the snippet, and return (prefix, secret, suffix)."""
    if rng.random() < 0.1:
        snippet = snippet.upper()
    position = rng.choice(
        [0, len(snippet), *(space.start() for space in re.finditer(r"\s", snippet))]
    )
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(
        rng.choice(_SECRET_NAMES)
    )
    key_lines = "\n".join(["{b64}"] * rng.randint(1, 4) + ["{b8-60}"])
    context, secret = rng.choices(
        [
            (
                rng.choice(_ASSIGNMENT_TEMPLATES),
                rng.choice(_PREFIXED_SECRET_TEMPLATES + 3 * _GENERIC_SECRET_TEMPLATES),
            ),
            ("<>", rng.choice(_PREFIXED_SECRET_TEMPLATES)),
            (
                _PRIVATE_KEY_TEMPLATE.replace(
                    "$", rng.choice(["", "RSA ", "EC ", "OPENSSH "])
                ),
                key_lines,
            ),
            (" ".join(rng.choices(_NON_SECRET_TEMPLATES, k=2)) + "<>", ""),
            ("<>", ""),
        ],
        weights=[8, 3, 1, 7, 1],
    )[0]
    prefix, suffix = _fill_template(context.replace("$", name), rng).split("<>")
    return (
        f"{snippet[:position]} {prefix}".lstrip(),
        _fill_template(secret, rng),
        f"{suffix} {snippet[position:].lstrip()}".rstrip(),
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length = match.groups()
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return re.sub(r"\{(\w)(\d+)(?:-(\d+))?\}", expand_placeholder, template)
