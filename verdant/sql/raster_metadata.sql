SELECT scene_id, band, crs, height, width, dtype, nodata, transform.a AS pixel_size,
       least(transform.c, transform.a * width + transform.c, transform.b * height + transform.c,
             transform.a * width + transform.b * height + transform.c) AS min_x,
       least(transform.f, transform.d * width + transform.f, transform.e * height + transform.f,
             transform.d * width + transform.e * height + transform.f) AS min_y,
       greatest(transform.c, transform.a * width + transform.c, transform.b * height + transform.c,
                transform.a * width + transform.b * height + transform.c) AS max_x,
       greatest(transform.f, transform.d * width + transform.f, transform.e * height + transform.f,
                transform.d * width + transform.e * height + transform.f) AS max_y,
       CAST(len(overviews) AS INTEGER) AS n_overviews
FROM raster_headers
