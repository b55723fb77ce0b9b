-- Each event's label with its class weight n / n_c.
SELECT l.event_id, l.label, w.weight AS class_weight
FROM ({event_labels}) l JOIN ({label_class_weights}) w USING (label)
