SELECT *, max(distance) OVER () AS threshold FROM input_shape_gaps
