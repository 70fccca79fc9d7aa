SELECT scene_id, observed_on, measured_clear_pct FROM dim_scene
WHERE observed_on = (SELECT max(observed_on) FROM dim_scene) AND measured_clear_pct < 10
