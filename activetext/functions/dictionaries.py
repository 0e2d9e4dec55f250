"""Fixed word lists used by the text cleaning rules.

The values are data, not logic: the cleaning chain in ``text.py`` turns them
into Spark column expressions.
"""

from __future__ import annotations

# Chat slang: upper-case word -> meaning, in dictionary order.  Four keys occur
# twice (B4N, LOL, IDC, LMAO); the later value wins.
SLANG_PAIRS: tuple[tuple[str, str], ...] = (
    ("AFAIK", "As Far As I Know"),
    ("AFK", "Away From Keyboard"),
    ("ASAP", "As Soon As Possible"),
    ("ATK", "At The Keyboard"),
    ("ATM", "At The Moment"),
    ("A3", "Anytime, Anywhere, Anyplace"),
    ("BAK", "Back At Keyboard"),
    ("BBL", "Be Back Later"),
    ("BBS", "Be Back Soon"),
    ("BFN", "Bye For Now"),
    ("B4N", "Bye For Now"),
    ("BRB", "Be Right Back"),
    ("BRT", "Be Right There"),
    ("BTW", "By The Way"),
    ("B4", "Before"),
    ("B4N", "Bye For Now"),
    ("CU", "See You"),
    ("CUL8R", "See You Later"),
    ("CYA", "See You"),
    ("FAQ", "Frequently Asked Questions"),
    ("FC", "Fingers Crossed"),
    ("FWIW", "For What It's Worth"),
    ("FYI", "For Your Information"),
    ("GAL", "Get A Life"),
    ("GG", "Good Game"),
    ("GN", "Good Night"),
    ("GMTA", "Great Minds Think Alike"),
    ("GR8", "Great!"),
    ("G9", "Genius"),
    ("IC", "I See"),
    ("ICQ", "I Seek you"),
    ("ILU", "I Love You"),
    ("IMHO", "In My Honest/Humble Opinion"),
    ("IMO", "In My Opinion"),
    ("IOW", "In Other Words"),
    ("IRL", "In Real Life"),
    ("KISS", "Keep It Simple, Stupid"),
    ("LDR", "Long Distance Relationship"),
    ("LMAO", "Laugh My Ass Off"),
    ("LOL", "Laughing Out Loud"),
    ("LTNS", "Long Time No See"),
    ("L8R", "Later"),
    ("MTE", "My Thoughts Exactly"),
    ("M8", "Mate"),
    ("NRN", "No Reply Necessary"),
    ("OIC", "Oh I See"),
    ("PITA", "Pain In The Ass"),
    ("PRT", "Party"),
    ("PRW", "Parents Are Watching"),
    ("QPSA", "Que Pasa"),
    ("ROFL", "Rolling On The Floor Laughing"),
    ("ROFLOL", "Rolling On The Floor Laughing Out Loud"),
    ("ROTFLMAO", "Rolling On The Floor Laughing My Ass Off"),
    ("SK8", "Skate"),
    ("STATS", "Your sex and age"),
    ("ASL", "Age, Sex, Location"),
    ("THX", "Thank You"),
    ("TTFN", "Ta-Ta For Now!"),
    ("TTYL", "Talk To You Later"),
    ("U", "You"),
    ("U2", "You Too"),
    ("U4E", "Yours For Ever"),
    ("WB", "Welcome Back"),
    ("WTF", "What The Fuck"),
    ("WTG", "Way To Go!"),
    ("WUF", "Where Are You From?"),
    ("W8", "Wait"),
    ("7K", "Sick"),
    (":-D", "Laugher"),
    ("TFW", "That feeling when"),
    ("MFW", "My face when"),
    ("MRW", "My reaction when"),
    ("IFYP", "I feel your pain"),
    ("LOL", "Laughing out loud"),
    ("TNTL", "Trying not to laugh"),
    ("JK", "Just kidding"),
    ("IDC", "I don't care"),
    ("ILY", "I love you"),
    ("IMU", "I miss you"),
    ("ADIH", "Another day in hell"),
    ("IDC", "I don't care"),
    ("ZZZ", "Sleeping, bored, tired"),
    ("WYWH", "Wish you were here"),
    ("TIME", "Tears in my eyes"),
    ("BAE", "Before anyone else"),
    ("FIMH", "Forever in my heart"),
    ("BSAAW", "Big smile and a wink"),
    ("BWL", "Bursting with laughter"),
    ("LMAO", "Laughing my ass off"),
    ("BFF", "Best friends forever"),
    ("CSL", "Can't stop laughing"),
)

# Emoticons: literal, case-sensitive key -> name, applied one at a time in this
# order (each replacement sees the output of the earlier ones).
EMOTICON_PAIRS: tuple[tuple[str, str], ...] = (
    (":)", "smile"),
    (":-)", "smile"),
    (";d", "wink"),
    (":-E", "vampire"),
    (":(", "sad"),
    (":-(", "sad"),
    (":-<", "sad"),
    (":P", "raspberry"),
    (":O", "surprised"),
    (":-@", "shocked"),
    (":@", "shocked"),
    (":-$", "confused"),
    (":\\", "annoyed"),
    (":#", "mute"),
    (":X", "mute"),
    (":^)", "smile"),
    (":-&", "confused"),
    ("$_$", "greedy"),
    ("@@", "eyeroll"),
    (":-!", "confused"),
    (":-D", "smile"),
    (":-0", "yell"),
    ("O.o", "confused"),
    ("<(-_-)>", "robot"),
    ("d[-_-]b", "dj"),
    (":'-)", "sadsmile"),
    (";)", "wink"),
    (";-)", "wink"),
    ("O:-)", "angel"),
    ("O*-)", "angel"),
    ("(:-D", "gossip"),
    ("=^.^=", "cat"),
)

# Prefix put in front of an emoticon's name when it replaces the emoticon.
EMOTICON_PREFIX = "EMOJI"

# The 32 ASCII punctuation characters.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def slang_map() -> dict[str, str]:
    """Slang lookup with the later value winning for repeated keys."""
    return dict(SLANG_PAIRS)
