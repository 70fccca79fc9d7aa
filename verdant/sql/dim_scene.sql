SELECT * FROM dim_scene
