SELECT report_name, report_name || '_20240415_000000' AS folder_name, header_line, row_count,
    coalesce(text_chars, 0)::BIGINT AS text_chars
FROM (
    SELECT 'data_by_hour' AS report_name,
        'hour_of_day,brightness_score,danceability_score,most_common_genre,male_score,entries' AS header_line,
        count(*) AS row_count, sum(length(most_common_genre)) AS text_chars
    FROM (${hourly_profile})
    UNION ALL
    SELECT 'large_sheet',
        'listener_id,played_at,track_id,song_name,featured_artists,album_name,release_date,duration_sec,'
            || 'artist_id,track_url,isrc,artist_name,artist_genre,mbid,danceability,instrumentality,'
            || 'instrumentality_prob,gender,gender_prob,timbre,tonality',
        count(*),
        sum(length(concat(*COLUMNS(* EXCLUDE (listener_id, duration_sec, instrumentality_prob, gender_prob)))))
    FROM (${wide_play_log})
)
