"""Small random tables that satisfy the key constraints while covering as many edge cases as possible.

All names, IDs and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.rows import make_highlevel_body, recordings

# Close to a month boundary, a week boundary, a daylight saving transition and the models' cutoff.
EPOCH = datetime(2024, 3, 27, tzinfo=timezone.utc)

INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024-03-30",
    "2024-03-30T10:00:00",
    "2024-03-30 10:00:00Z",
    "2024-03-30T10:00Z",
    "2024-03-30T24:00:00Z",
    "2024-03-30T10:00:60Z",
    "2024-03-30T10:00:00.Z",
    "2024-03-30T10:00:00.1234567Z",
    "2024-03-30T10:00:00+18:01",
    "2024-03-30T10:00:00+0100",
    "2024-03-30T10:00:00z",
    "2024-03-30T10:00:00Z ",
    "2024-03-30T10:00:00Z\n",
    " 2024-03-30T10:00:00Z",
    "2024-04-31T10:00:00Z",
    "2023-02-29T10:00:00Z",
    "1900-02-29T10:00:00Z",
    "0000-01-01T10:00:00Z",
    "\u0662\u0660\u0662\u0664-03-30T10:00:00Z",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-30T10:00:00Z",
    "2024-02-29T23:59:59.999999Z",
    "2024-03-01T00:30:00+18:00",
    "2024-01-31T23:30:00.5-18:00",
    "2000-02-29T00:00:00-00:00",
    "1969-12-31T23:59:59.5Z",
]
NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    "Bo, Cy",
    '"quoted"',
    'half"quote',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "#hash",
    "null",
    "e\u0301",
    "\uffee",
    "\U0001f3b5",
]
GENRES = ["rock", "Rock", "pop", "rock ", "", "a, b", "\uffee", "\U0001f3b5", "jazz"]
GENRE_STRINGS = [None] * 3 + [
    "",
    ",",
    " ",
    "rock",
    "pop,  rock ,jazz,",
    "pop,\u00a0pop",
    "\u2003folk\u00a0,\n\u0085x",
]
RELEASE_DATES = [
    None,
    "",
    "0000",
    "0000-01",
    "1999",
    "1990-13",
    "2001-02-03",
    "2001-2-3",
    "1999\n",
    "19999",
    "0987",
]
MALFORMED_BODIES = [None, "", " ", "null", "[]", "[{}]", "7", '"x"', "<html>", "{"]
MALFORMED_BODIES += ["{} x", "{}{}", "{},{}", "{}]", "{'a': 1}"]
EDGE_CASE_RECORDINGS = [
    "{}",
    '{"recordings": null}',
    '{"recordings": [null, {"id": "m1"}]}',
    '{"Recordings": [{"id": "m2"}]}',
]

ARTISTS = ["", " ", "A1", "\uffee", "\U0001f3b5", *(f"a{n}" for n in range(25))]
TRACKS = ["", " ", "T1", *(f"t{n}" for n in range(70))]
ISRCS = ["", "i1", "I-1", "\uffee", "\U0001f3b5", *(f"I{n}" for n in range(45))]
MBIDS = ["", "I1", *(f"m{n}" for n in range(45))]


class EdgeCaseGenerator(random.Random):
    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def skewed(self, values: list):
        """Return the last value with probability 1/3, otherwise sample with a bias toward the end of the list."""
        return (
            values[-1]
            if self.random() < 1 / 3
            else values[-1 - int(len(values) * self.random() ** 2)]
        )

    def moment(self, first_day: int, last_day: int) -> datetime:
        """Return a timestamp on or near a 15-minute boundary, so that ties and exact gaps are common."""
        day_offset = timedelta(days=self.randint(first_day, last_day))
        jitter = timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 1500, 100_000_000])
        )
        return (
            EPOCH + day_offset + timedelta(minutes=15 * self.randint(-10, 10)) + jitter
        )

    def spelling(self, timestamp: datetime) -> str:
        if self.random() < 0.05:
            return self.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.choice([0, 0, 0, 0, 0, 0, 330, -300])))
        precision = self.choice(["auto"] * 5 + ["microseconds"])
        return (
            timestamp.astimezone(tz)
            .isoformat(timespec=precision)
            .replace("+00:00", "Z")
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def label(self, *labels: str) -> str | None:
        return self.choice([*labels * 4, None, "unknown", labels[0].title()])

    def probability(self) -> float | None:
        return self.maybe(self.choice([0.625, 0.875, 0.5, 1, 0, 0.565, self.random()]))

    def plays(self) -> list[tuple]:
        keys = {
            (self.skewed(list(range(-2, 12))), self.spelling(self.moment(-4, 6)))
            for _ in range(2500)
        }
        keys |= {
            (0, played_at) for played_at in INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS
        } | {(90, "unknown")}
        return [(*key, self.maybe(self.skewed(TRACKS), 0.97)) for key in sorted(keys)]

    def songs(self) -> list[tuple]:
        return [
            (
                track_id,
                self.choice(NAMES),
                self.maybe(", ".join(self.choices(NAMES[1:], k=self.randint(0, 3)))),
                self.choice(NAMES),
                self.choice(RELEASE_DATES),
                self.choice([None, 0, -5, 1, 200, 200, 1800, 1801, 2**31 - 1]),
                self.maybe(self.choice(ARTISTS)),
                self.choice(NAMES),
                self.maybe(self.choice(ISRCS)),
            )
            for track_id in self.sample(TRACKS, 55)
        ]

    def features(self) -> list[tuple]:
        return [
            (
                isrc,
                mbid,
                self.label("danceable", "not_danceable"),
                self.label("instrumental", "voice"),
                self.probability(),
                self.label("male", "female"),
                self.probability(),
                self.label("bright", "dark"),
                self.label("tonal", "atonal"),
            )
            for isrc, mbid in zip(self.sample(ISRCS, 18), self.sample(MBIDS, 18))
        ]

    def track(self, track_id: str | None) -> dict:
        artists = [
            self.maybe(
                {"id": self.maybe(self.choice(ARTISTS)), "name": self.choice(NAMES)}
            )
            for _ in range(self.choice([0] * 3 + [1] * 30 + [2, 2, 3]))
        ]
        return {
            "id": track_id,
            "name": self.choice(NAMES),
            "duration_ms": self.choice(
                [None, 0, 499, 500, 1500, 2500, -1500, 180_501, 2**31 - 1]
            ),
            "album": self.maybe(
                {"name": self.choice(NAMES), "release_date": self.choice(RELEASE_DATES)}
            ),
            "artists": self.maybe(artists),
            "external_urls": self.maybe({"web": self.choice(NAMES)}),
            "external_ids": self.maybe({"isrc": self.maybe(self.choice(ISRCS))}),
        }

    def item(self, played_at: str, track_id: str) -> dict:
        return {
            "played_at": self.maybe(played_at, 0.97),
            "track": self.maybe(self.track(track_id), 0.97),
        }

    def pages(self) -> list[tuple]:
        """Generate overlapping pages of each listener's play history. Every third listener has duplicate keys."""
        pages = []
        poll_ids = iter(self.sample(range(1000), 1000))
        for listener_id in range(4, 16):
            timestamps = sorted({self.moment(5, 9) for _ in range(70)})
            history = [
                (self.spelling(timestamp), self.choice(TRACKS), timestamp)
                for timestamp in timestamps
            ]
            history = list(
                {played_at: (played_at, *rest) for played_at, *rest in history}.values()
            )
            for end in self.sample(
                range(1, len(history)), 1 if listener_id == 14 else 8
            ):
                plays = [
                    play
                    for play in history[max(end - self.choice([0, 6, 12, 55]), 0) : end]
                    if self.maybe(1)
                ]
                if listener_id % 3 == 0 and plays and self.random() < 0.7:
                    played_at, track_id, timestamp = self.choice(plays)
                    plays.append((played_at, self.choice([track_id, "t1"]), timestamp))
                items = [
                    self.maybe(self.item(played_at, track_id), 0.97)
                    for played_at, track_id, _ in reversed(plays)
                ]
                polled_at = history[end][2].replace(minute=0)
                pages.append(
                    (next(poll_ids), listener_id, polled_at, self.maybe(items, 0.95))
                )
        return self.with_copies(pages)

    def catalog(self) -> list[tuple]:
        def make_artist() -> dict | None:
            genres = self.choices([*GENRES, None], k=self.randint(0, 4))
            return self.maybe(
                {"id": self.maybe(self.choice(ARTISTS)), "genres": self.maybe(genres)}
            )

        requests = [
            (n, self.fetch_time(), self.maybe([make_artist() for _ in range(n % 9)]))
            for n in range(25)
        ]
        return self.with_copies(requests)

    def fetch_time(self) -> datetime:
        return EPOCH + timedelta(
            hours=12 * self.randint(0, 3), microseconds=self.choice([0, 0, -1])
        )

    def recording_body(self) -> str:
        mbids = [
            self.maybe(self.choice(MBIDS))
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 2]))
        ]
        multiline_body = f"\n {json.dumps(json.loads(recordings(*mbids)), indent=1)}\n"
        return self.choice(
            [recordings(*mbids)] * 12 + [multiline_body, *EDGE_CASE_RECORDINGS]
        )

    def feature_body(self) -> str:
        predictions = {
            "danceability": (
                self.label("danceable", "not_danceable"),
                self.probability(),
            ),
            "voice_instrumental": (
                self.label("instrumental", "voice"),
                self.probability(),
            ),
            "gender": (self.label("male", "female"), self.probability()),
            "timbre": (self.label("bright", "dark"), None),
            "tonal_atonal": (self.label("tonal", "atonal"), None),
        }
        valid_body = make_highlevel_body(
            **dict(self.sample(sorted(predictions.items()), self.choice([2, 5, 5])))
        )
        return self.choice(
            [valid_body] * 8
            + ["{}", '{"highlevel": null}', '{"highlevel": {"gender": null}}']
        )

    def responses(self, keys: list[str], make_valid_body) -> list[tuple]:
        def make_body() -> str | None:
            return self.choice(
                [make_valid_body()] * 6
                + [make_valid_body()[:-3], self.choice(MALFORMED_BODIES)]
            )

        statuses = [200] * 7 + [404, 404, 429, 503]
        return self.with_copies(
            [
                (
                    n,
                    self.choice(keys),
                    self.choice(statuses),
                    make_body(),
                    self.fetch_time(),
                )
                for n in range(100)
            ]
        )

    def attempt_time(self) -> datetime | None:
        return self.maybe(self.fetch_time().replace(tzinfo=None), 0.7)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all eleven tables, keyed by table name."""
    rng = EdgeCaseGenerator(seed)
    artists = rng.sample(ARTISTS, 20)
    return {
        "plays": rng.plays(),
        "song_data": rng.songs(),
        "artist_data": [
            (artist, rng.choice(NAMES), rng.choice(GENRE_STRINGS)) for artist in artists
        ],
        "genres": [
            (artist, genre)
            for artist in artists[:11]
            for genre in rng.sample(GENRES, rng.randint(1, 4))
        ],
        "audio_features": rng.features(),
        "failed_isrcs": [(isrc, rng.attempt_time()) for isrc in rng.sample(ISRCS, 9)],
        "invalid_mbids": [
            (mbid, rng.maybe(rng.choice(ISRCS[:8]), 0.7), rng.attempt_time())
            for mbid in rng.sample(MBIDS, 8)
        ],
        "recent_plays": rng.pages(),
        "artist_catalog": rng.catalog(),
        "recording_responses": rng.responses(ISRCS, rng.recording_body),
        "feature_responses": rng.responses(MBIDS, rng.feature_body),
    }
