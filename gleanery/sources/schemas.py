"""DDL schemas for each dataset, with fields in file order. All fields are nullable."""

FLIGHTS = """
    year INT, month INT, unique_carrier STRING, origin_airport_id STRING, dest_airport_id STRING,
    dep_delay INT, dep_delay_new INT, arr_delay INT, arr_delay_new INT, cancelled INT
"""

POSTS = """
    id_str STRING, coordinates MAP<STRING,STRING>, created_at STRING,
    current_user_retweet MAP<STRING,STRING>, entities MAP<STRING,STRING>, favorited STRING,
    in_reply_to_screen_name STRING, in_reply_to_status_id_str STRING, place MAP<STRING,STRING>,
    possibly_sensitive STRING, retweet_count INT, source STRING, text STRING, truncated STRING,
    author MAP<STRING,STRING>, withheld_copyright STRING, withheld_in_countries ARRAY<STRING>,
    withheld_scope STRING
"""

LEXICON = "term STRING, kind STRING"

CRAWL = """
    fetch_time STRING, content_length BIGINT, content_type STRING, status_code INT,
    ip_address STRING, url STRING, html STRING
"""

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SEARCHES = "user_id STRING, search_time STRING, query STRING"

SEARCH_USERS = "user_id STRING, age INT"

NGRAMS = "word STRING, year INT, occurrences INT"

SONGS = """
    track_id STRING, analysis_sample_rate STRING, artist_7digitalid STRING,
    artist_familiarity STRING, artist_hotness DOUBLE, artist_id STRING, artist_latitude STRING,
    artist_location STRING, artist_longitude STRING, artist_mbid STRING, artist_mbtags STRING,
    artist_mbtags_count STRING, artist_name STRING, artist_playmeid STRING, artist_terms STRING,
    artist_terms_freq STRING, artist_terms_weight STRING, audio_md5 STRING,
    bars_confidence STRING, bars_start STRING, beats_confidence STRING, beats_start STRING,
    danceability DOUBLE, duration DOUBLE, end_of_fade_in STRING, energy STRING, song_key STRING,
    key_confidence STRING, loudness STRING, mode STRING, mode_confidence STRING,
    release_name STRING, release_7digitalid STRING, sections_confidence STRING,
    sections_start STRING, segments_confidence STRING, segments_loudness_max STRING,
    segments_loudness_max_time STRING, segments_loudness_max_start STRING,
    segments_pitches STRING, segments_start STRING, segments_timbre STRING,
    similar_artists STRING, song_hotness DOUBLE, song_id STRING, start_of_fade_out STRING,
    tatums_confidence STRING, tatums_start STRING, tempo DOUBLE, time_signature STRING,
    time_signature_confidence STRING, title STRING, track_7digitalid STRING, year INT
"""

ACCESS_LOG = "log_file STRING, line_no BIGINT, line STRING"

APP_LOG = """
    log_id BIGINT, received_at TIMESTAMP, source_name STRING, severity STRING, program STRING,
    message STRING
"""

# The JSON object that the application logs for each web request. Field names are case-sensitive.
WEB_REQUEST = """
    AUTH_TYPE STRING, HTTP_REFERER STRING, pid STRING, SCRIPT_NAME STRING, REQUEST_METHOD STRING,
    PATH_INFO STRING, SERVER_PROTOCOL STRING, QUERY_STRING STRING, CONTENT_LENGTH STRING,
    HTTP_USER_AGENT STRING, user_id STRING, SERVER_NAME STRING, REMOTE_ADDR STRING,
    hostname STRING, SERVER_PORT STRING, timestamp STRING, controller STRING, HTTP_HOST STRING,
    thread STRING, HTTP_X_FORWARDED_FOR STRING, action STRING, X_FORWARDED_FOR STRING
"""

# _p is the person identifier, _t the event time in epoch seconds, and _n the event name.
USER_EVENTS = "_p STRING, _t BIGINT, _n STRING, referrer STRING, url STRING"

ID_MAP = "email STRING, id STRING"
