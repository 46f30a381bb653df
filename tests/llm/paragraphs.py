"""Sample text in morphologically rich languages, which use affixes in place of function words.

All paragraphs are synthetic test data.
"""

INFLECTED_PROSE = {
    "tr": (
        "Geçen yaz ailemle birlikte küçük bir sahil kasabasına gittik. Sabahları erkenden kalkıp"
        " balıkçıların limana dönüşünü izliyor, öğleden sonraları ise zeytin ağaçlarının gölgesinde"
        " kitap okuyorduk. Kasabanın dar sokaklarında yürürken eski taş evlerin pencerelerinden"
        " sarkan çiçekleri görmek bizi mutlu ediyordu. Akşamları komşularımız bahçelerinde"
        " topladıkları meyveleri getiriyor, çocukluklarında yaşadıkları olayları anlatıyorlardı."
        " Tatilin sonunda şehre dönmek istemedik, çünkü orada geçirdiğimiz günler hayatımızın en"
        " huzurlu günleriydi. Gelecek yıl arkadaşlarımızı da yanımıza alarak yeniden gitmeyi ve"
        " çevredeki köyleri gezmeyi düşünüyoruz."
    ),
    "zu": (
        "Ngesonto eledlule sivakashele ugogo emakhaya, lapho ehlala khona nabazukulu bakhe."
        " Ekuseni izingane zivuka ngokushesha ziyokha amanzi emfuleni ngaphambi kokuba ziye"
        " esikoleni. Abafana balusa izinkomo ezintabeni, kanti amantombazane asiza omama emasimini."
        " Ntambama abantu bahlangana ngaphansi kwesihlahla esikhulu bakhulume ngezindaba"
        " zomphakathi. Ugogo wasixoxela izinganekwane ezindala ngezilwane ezazihlala ehlathini,"
        " futhi sonke sahleka kakhulu. Ngakusasa sahamba sayothenga ukudla edolobheni, sabuya"
        " sapheka inyama nemifino. Sajabula kakhulu ukubona izihlobo zethu, futhi sathembisa ukuthi"
        " sizobuya ngamaholide kaKhisimusi uma izikole sezivaliwe."
    ),
    "et": (
        "Eelmisel suvel sõitsime perega väikesele saarele, kus elavad minu vanavanemad. Hommikuti"
        " käisime metsas marju korjamas ja pärastlõunal ujusime jahedas merevees. Vanaisa õpetas"
        " lastele võrkude parandamist ning jutustas lugusid tormidest, mida ta nooruses merel"
        " kogenud oli. Õhtuti kütsime sauna, küpsetasime värsket kala ja vaatasime, kuidas päike"
        " aeglaselt kadakate taha vajus. Naabrid tulid sageli külla ning tõid kaasa koduleiba,"
        " mett ja oma aias kasvanud õunu. Linna tagasi jõudes tundusid tänavad lärmakad, mistõttu"
        " otsustasime järgmisel aastal saarele kauemaks jääda."
    ),
    "lt": (
        "Praėjusią vasarą su šeima išvažiavome į nedidelį kaimą prie ežero, kuriame gyvena mano"
        " seneliai. Rytais eidavome į mišką rinkti uogų, o popietėmis plaukiodavome sena medine"
        " valtimi. Senelis mokė vaikus taisyti tinklus ir pasakodavo istorijas apie audras, kurias"
        " matė jaunystėje. Vakarais kūrendavome pirtį, kepdavome šviežią žuvį ir stebėdavome,"
        " kaip saulė lėtai leidžiasi už aukštų pušų. Kaimynai dažnai užsukdavo pasisvečiuoti,"
        " atnešdavo naminės duonos, medaus ir savo sode užaugintų obuolių. Sugrįžus miesto gatvės"
        " atrodė triukšmingos, todėl nusprendėme kitais metais pasilikti ilgiau."
    ),
    "pl": (
        "Zeszłego lata pojechaliśmy z rodziną do małej wioski nad jeziorem, gdzie mieszkają moi"
        " dziadkowie. Rano chodziliśmy do lasu zbierać jagody, a po południu pływaliśmy starą"
        " drewnianą łodzią. Dziadek uczył dzieci naprawiać sieci i opowiadał historie o burzach,"
        " które przeżył w młodości. Wieczorami rozpalaliśmy ognisko, piekliśmy świeże ryby i"
        " patrzyliśmy, jak słońce powoli znika za wysokimi sosnami. Sąsiedzi często przychodzili"
        " w odwiedziny, przynosząc domowy chleb, miód oraz jabłka ze swojego sadu. Po powrocie"
        " ulice wydawały się hałaśliwe, więc postanowiliśmy następnym razem zostać dłużej."
    ),
    "ko": (
        "지난 여름 우리 가족은 할머니가 살고 계시는 작은 바닷가 마을을 찾아갔다. 아침마다 일찍"
        " 일어나 어부들이 항구로 돌아오는 모습을 구경했고, 오후에는 커다란 나무 그늘에서 책을"
        " 읽었다. 할아버지는 아이들에게 그물을 고치는 방법을 가르쳐 주셨으며 젊은 시절에 겪었던"
        " 폭풍 이야기를 들려주셨다. 저녁이 되면 이웃들이 밭에서 기른 채소와 과일을 가지고 놀러"
        " 왔고, 우리는 마당에 둘러앉아 생선을 구워 먹었다. 도시로 돌아오니 거리가 너무 시끄럽게"
        " 느껴져서 내년에는 친구들과 함께 가서 더 오래 머물기로 했다."
    ),
    "he": (
        "בקיץ שעבר נסענו עם המשפחה לכפר קטן ליד האגם, שבו גרים הסבים שלי. בבקרים הלכנו ליער"
        " לאסוף פירות, ואחר הצהריים שטנו בסירת העץ הישנה. סבא לימד את הילדים לתקן רשתות וסיפר"
        " סיפורים על הסערות שעבר בצעירותו. בערבים הדלקנו מדורה, צלינו דגים טריים והסתכלנו איך"
        " השמש שוקעת לאט מאחורי העצים הגבוהים. השכנים באו לבקר לעתים קרובות והביאו לחם ביתי, דבש"
        " ותפוחים מהגינה שלהם. כשחזרנו העירה הרחובות נראו רועשים, ולכן החלטנו להישאר בשנה הבאה"
        " זמן רב יותר."
    ),
    "id": (
        "Musim panas lalu kami sekeluarga pergi ke sebuah desa kecil di tepi danau, tempat kakek"
        " dan nenek tinggal. Setiap pagi kami berjalan ke hutan untuk memetik buah, lalu sore"
        " harinya mendayung perahu kayu yang sudah tua. Kakek mengajari anak-anak memperbaiki"
        " jaring dan menceritakan badai yang pernah dialaminya ketika masih muda. Pada malam hari"
        " kami menyalakan api unggun, membakar ikan segar, dan memandang matahari yang perlahan"
        " tenggelam. Para tetangga sering berkunjung sambil membawa roti, madu, serta mangga dari"
        " kebunnya. Setelah kembali ke kota, jalanan terasa sangat bising."
    ),
}
