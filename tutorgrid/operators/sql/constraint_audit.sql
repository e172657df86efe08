-- Every declared key, reference, uniqueness and check rule violated by the snapshot.
WITH pk AS (
  SELECT 'users' AS tbl, id FROM users UNION ALL SELECT 'mentors', id FROM mentors
  UNION ALL SELECT 'mentor_stacks', id FROM mentor_stacks UNION ALL SELECT 'mentor_slots', id FROM mentor_slots
  UNION ALL SELECT 'bookings', id FROM bookings UNION ALL SELECT 'payments', id FROM payments
  UNION ALL SELECT 'interview_feedback', id FROM interview_feedback UNION ALL SELECT 'courses', id FROM courses
  UNION ALL SELECT 'course_syllabus', id FROM course_syllabus UNION ALL SELECT 'enrollments', id FROM enrollments),
fk AS (
  SELECT 'mentors' AS tbl, 'fk_user_id' AS rule, user_id AS ref FROM mentors WHERE user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'mentor_stacks', 'fk_mentor_id', mentor_id FROM mentor_stacks WHERE mentor_id NOT IN (SELECT id FROM mentors WHERE id IS NOT NULL)
  UNION ALL SELECT 'mentor_slots', 'fk_mentor_id', mentor_id FROM mentor_slots WHERE mentor_id NOT IN (SELECT id FROM mentors WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'fk_slot_id', slot_id FROM bookings WHERE slot_id NOT IN (SELECT id FROM mentor_slots WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'fk_mentor_id', mentor_id FROM bookings WHERE mentor_id NOT IN (SELECT id FROM mentors WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'fk_student_id', student_id FROM bookings WHERE student_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', 'fk_booking_id', booking_id FROM payments WHERE booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', 'fk_enrollment_id', enrollment_id FROM payments WHERE enrollment_id NOT IN (SELECT id FROM enrollments WHERE id IS NOT NULL)
  UNION ALL SELECT 'interview_feedback', 'fk_booking_id', booking_id FROM interview_feedback WHERE booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
  UNION ALL SELECT 'courses', 'fk_mentor_id', mentor_id FROM courses WHERE mentor_id NOT IN (SELECT id FROM mentors WHERE id IS NOT NULL)
  UNION ALL SELECT 'course_syllabus', 'fk_course_id', course_id FROM course_syllabus WHERE course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
  UNION ALL SELECT 'enrollments', 'fk_course_id', course_id FROM enrollments WHERE course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
  UNION ALL SELECT 'enrollments', 'fk_student_id', student_id FROM enrollments WHERE student_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)),
uq AS (
  SELECT 'mentors' AS tbl, 'uq_mentors' AS rule, coalesce(user_id::VARCHAR, 'NULL') AS key FROM mentors
  UNION ALL SELECT 'mentor_stacks', 'uq_stack', coalesce(mentor_id::VARCHAR, 'NULL') || ',' || coalesce(stack, 'NULL') FROM mentor_stacks
  UNION ALL SELECT 'mentor_slots', 'uq_slot', coalesce(mentor_id::VARCHAR, 'NULL') || ',' || coalesce(strftime(start_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), 'NULL') FROM mentor_slots
  UNION ALL SELECT 'course_syllabus', 'uq_syllabus', coalesce(course_id::VARCHAR, 'NULL') || ',' || coalesce(position::VARCHAR, 'NULL') FROM course_syllabus
  UNION ALL SELECT 'interview_feedback', 'uq_feedback', coalesce(booking_id::VARCHAR, 'NULL') FROM interview_feedback
  UNION ALL SELECT 'payments', 'uq_idem', idempotency_key FROM payments WHERE idempotency_key IS NOT NULL
  UNION ALL SELECT 'payments', 'uq_txn', coalesce(provider, 'NULL') || ',' || upper(provider_txn_id) FROM payments WHERE provider_txn_id IS NOT NULL
  UNION ALL SELECT 'bookings', 'uq_live_booking', coalesce(slot_id::VARCHAR, 'NULL') FROM bookings WHERE status IN ('pending_payment', 'payment_review', 'confirmed', 'completed')
  UNION ALL SELECT 'enrollments', 'uq_live_enrollment', coalesce(course_id::VARCHAR, 'NULL') || ',' || coalesce(student_id::VARCHAR, 'NULL') FROM enrollments WHERE status IN ('pending_payment', 'payment_review', 'active', 'completed'))
SELECT tbl, 'pk' AS rule, coalesce(id::VARCHAR, 'NULL') AS key, count(*)::BIGINT AS n FROM pk GROUP BY tbl, id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT tbl, rule, ref::VARCHAR, count(*)::BIGINT FROM fk GROUP BY tbl, rule, ref
UNION ALL SELECT tbl, rule, key, count(*)::BIGINT FROM uq GROUP BY tbl, rule, key HAVING count(*) > 1
UNION ALL SELECT 'interview_feedback', 'rating', id::VARCHAR, count(*)::BIGINT FROM interview_feedback WHERE student_rating < 1 OR student_rating > 5 GROUP BY id
UNION ALL SELECT 'courses', 'seats', id::VARCHAR, count(*)::BIGINT FROM courses WHERE enrolled_count < 0 OR enrolled_count > seat_limit GROUP BY id
UNION ALL SELECT 'payments', 'target', id::VARCHAR, count(*)::BIGINT FROM payments WHERE (booking_id IS NULL) = (enrollment_id IS NULL) GROUP BY id
