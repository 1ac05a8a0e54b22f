"""Shape of the speech recognizer's JSON replies.

Word triples ``[word, start, end]`` and pairs ``[word, confidence]`` are
declared as string arrays (a JSON number read as a string keeps its value)
and cast to double where used, so a word start and a speaker label's ``from``
parse to the same double and can be compared exactly.
"""

REPLY_SCHEMA = (
    "state string, error string, result_index int, "
    "results array<struct<"
    "final: boolean, "
    "alternatives: array<struct<transcript: string, confidence: double, "
    "timestamps: array<array<string>>, word_confidence: array<array<string>>>>, "
    "word_alternatives: array<struct<start_time: double, end_time: double, "
    "alternatives: array<struct<word: string, confidence: double>>>>, "
    "keywords_result: map<string, array<struct<normalized_text: string, "
    "start_time: double, end_time: double, confidence: double>>>>>, "
    "speaker_labels array<struct<`from`: double, speaker: int, confidence: double>>"
)

#: Reply kinds assigned by classification.
KIND_STATE = "state"
KIND_ERROR = "error"
KIND_RESULT = "result"
KIND_RESULT_SPEAKERS = "result_speakers"
KIND_SPEAKERS = "speakers"
KIND_IGNORED = "ignored"
KIND_INVALID = "invalid"
RESULT_KINDS = (KIND_RESULT, KIND_RESULT_SPEAKERS)
