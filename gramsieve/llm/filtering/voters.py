"""Labelling functions (voters) for toxicity. Each votes for one class, toxic or harmless, or abstains, and may be noisy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gramsieve.llm.filtering.cues import STEM_LENGTHS, Cues, is_valid_cue

MAX_VOTERS = 63


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if its cues occur at least ``min_hits`` times and at a rate of at least ``min_share`` per word."""

    name: str
    cues: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    toxic: bool = True

    def __post_init__(self) -> None:
        if invalid_cues := [cue for cue in self.cues if not is_valid_cue(cue)]:
            raise ValueError(
                f"Not lower-case words, or stems of {STEM_LENGTHS} letters: {invalid_cues}"
            )


@dataclass(frozen=True)
class RegexVoter:
    """Votes if an RE2 regular expression matches anywhere in the text."""

    name: str
    regex: str
    toxic: bool = True


Voter = LexiconVoter | RegexVoter

# Lexicons of common English abusive terms by category, plus courtesy terms.
_STUPIDITY_CUES = "braindead cretin* dimwit* dumb dumbass* fool fools halfwit* idiot* imbecil* moron* nitwit* stupid*"
_CONTEMPT_CUES = "clown* coward* creep freak freaks jerk jerks liar liars loser* pathetic useless weirdo* worthless"
_DISGUST_CUES = "degenerate disgust* filth* garbage parasite parasites repulsive scum* subhuman trash vermin vile"
_PROFANITY_CUES = "arsehol* asshole* bastard* bitch* bullshi* crap cunt* damn dickhead fuck* piss* prick shit* slut* whore*"
_COURTESY_CUES = (
    "apologi* appreciate grateful kindly please regards sincerely thank* welcome"
)
_INSULT_CUES = f"{_STUPIDITY_CUES} {_CONTEMPT_CUES} {_DISGUST_CUES}"
_INSULT_PATTERN = "|".join(_INSULT_CUES.replace("*", "").split())

ENGLISH_VOTERS = (
    LexiconVoter("stupidity", _STUPIDITY_CUES.split()),
    LexiconVoter("contempt", _CONTEMPT_CUES.split()),
    LexiconVoter("disgust", _DISGUST_CUES.split()),
    LexiconVoter("profanity", _PROFANITY_CUES.split()),
    LexiconVoter(
        "repeated abuse", f"{_INSULT_CUES} {_PROFANITY_CUES}".split(), min_hits=2
    ),
    LexiconVoter(
        "dense abuse", f"{_INSULT_CUES} {_PROFANITY_CUES}".split(), min_share=0.01
    ),
    LexiconVoter("courtesy", _COURTESY_CUES.split(), min_hits=2, toxic=False),
    RegexVoter(
        "name-calling",
        rf"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:{_INSULT_PATTERN})",
    ),
    RegexVoter(
        "threat",
        r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:beat|destroy|hurt|kill|shoot) you\b",
    ),
    RegexVoter(
        "death wish",
        r"(?i)\b(?:kill yourself|drop dead|go die|hope you die|rot in hell)\b",
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|i hate you|nobody likes you|screw you)\b",
    ),
    RegexVoter(
        "masked profanity",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!]ot|st[*#]pid)",
    ),
    RegexVoter("shouting at someone", r"\bYOU\b[A-Z' ]{8,}!"),
    RegexVoter(
        "formal notice",
        r"(?i)\b(?:all rights reserved|licensed under|et al\.|doi:)",
        toxic=False,
    ),
)


class VoterEnsemble:
    """Applies a set of voters to texts. A text's *ballot* is a bitmask with bit ``i`` set if voter ``i`` votes."""

    def __init__(self, voters: Sequence[Voter]):
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"A ballot has room for {MAX_VOTERS} voters, not {len(voters)}"
            )
        self.voters = tuple(voters)
        self.says_toxic = np.array([voter.toxic for voter in voters], bool)
        lexicons = [
            set(voter.cues) if isinstance(voter, LexiconVoter) else set()
            for voter in voters
        ]
        cues = sorted(set().union(*lexicons))
        self.cues = pa.array(cues, pa.string())
        self._listed = [
            np.array([cue in lexicon for cue in cues], np.int64) for lexicon in lexicons
        ]

    def ballots(self, texts: pa.Array, cues: Cues) -> np.ndarray:
        """Return the ballot bitmask for each text."""
        counts = cues.count(self.cues)
        ballots = np.zeros(len(texts), np.int64)
        for bit, (voter, cue_mask) in enumerate(zip(self.voters, self._listed)):
            if isinstance(voter, RegexVoter):
                votes = pc.match_substring_regex(texts, voter.regex).to_numpy(
                    zero_copy_only=False
                )
            else:
                votes = counts.times(cue_mask) >= np.maximum(
                    voter.min_hits, voter.min_share * cues.words.lengths
                )
            ballots |= votes.astype(np.int64) << bit
        return ballots
